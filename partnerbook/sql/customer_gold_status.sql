SELECT customer_id, gold, registrations, conflicting FROM gold_status
