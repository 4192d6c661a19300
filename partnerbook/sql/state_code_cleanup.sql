SELECT state_id, state_code, regexp_full_match(state_code, '[A-Z]{2}') AS is_valid,
       count(*) OVER (PARTITION BY state_code) AS same_code_ids
FROM state_clean
