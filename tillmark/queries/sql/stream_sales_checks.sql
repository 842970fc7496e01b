SELECT batch_no, count(*) AS rows_read, count(*) FILTER (has_nulls) AS rows_with_nulls,
       count(*) FILTER (breaks_rules) AS rows_breaking_rules,
       count(*) FILTER (has_nulls OR breaks_rules) AS rows_quarantined,
       rows_read - rows_quarantined AS rows_passed, if(rows_quarantined = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT batch_no,
           true IN (order_number IS NULL, customer_id IS NULL, product_id IS NULL, store_id IS NULL, sales_date IS NULL,
                    quantity IS NULL, unit_price IS NULL, discount_amount IS NULL, source_updated_at IS NULL) AS has_nulls,
           least(quantity - 1, unit_price, discount_amount, quantity * unit_price - discount_amount) < 0 AS breaks_rules
    FROM sales_updates
)
GROUP BY batch_no
