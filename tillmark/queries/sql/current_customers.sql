-- The staged customers with all deliveries applied.
-- uses: upsert_customer_source
SELECT * REPLACE (trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, lower(trim(email, ' ')) AS email)
FROM upsert_customer_source
