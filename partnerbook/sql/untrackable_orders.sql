SELECT order_id, distinct_totals, matched_products FROM untrack
