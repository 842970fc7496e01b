SELECT * EXCLUDE (batch_no)
FROM (FROM dim_customer_source UNION ALL BY NAME FROM customer_updates)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_no DESC NULLS LAST) = 1
