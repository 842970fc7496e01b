WITH runs AS (
    SELECT batch_no AS delivery, row_number() OVER (ORDER BY batch_no NULLS FIRST) AS run_no
    FROM (SELECT batch_no FROM sales_updates UNION SELECT batch_no FROM customer_updates
          UNION SELECT batch_no FROM product_updates UNION SELECT NULL)
),
sales AS (
    FROM runs JOIN (FROM sales_source UNION ALL BY NAME FROM sales_updates) ON batch_no IS NULL OR batch_no <= delivery
    QUALIFY row_number() OVER (PARTITION BY run_no, sales_id ORDER BY batch_no DESC NULLS LAST) = 1
),
customers AS (
    FROM runs JOIN (FROM dim_customer_source UNION ALL BY NAME FROM customer_updates)
        ON batch_no IS NULL OR batch_no <= delivery
    QUALIFY row_number() OVER (PARTITION BY run_no, customer_id ORDER BY batch_no DESC NULLS LAST) = 1
),
products AS (
    FROM runs JOIN (FROM dim_product_source UNION ALL BY NAME FROM product_updates)
        ON batch_no IS NULL OR batch_no <= delivery
    QUALIFY row_number() OVER (PARTITION BY run_no, product_id ORDER BY batch_no DESC NULLS LAST) = 1
),
marks AS (
    SELECT run_no, delivery, max(COLUMNS('_watermark$')) OVER (ORDER BY run_no)
    FROM runs
    LEFT JOIN (SELECT run_no, max(source_updated_at) AS sales_watermark FROM sales GROUP BY ALL) USING (run_no)
    LEFT JOIN (SELECT run_no, max(source_updated_at) AS customer_watermark FROM customers GROUP BY ALL) USING (run_no)
    LEFT JOIN (SELECT run_no, max(source_updated_at) AS product_watermark FROM products GROUP BY ALL) USING (run_no)
),
judged AS (
    SELECT s.run_no, sales_id, [quantity * s.unit_price - discount_amount] AS amount,
           c.customer_id IS NOT NULL AS has_customer, p.product_id IS NOT NULL AS has_product,
           s.run_no = 1 OR s.source_updated_at > sales_watermark OR c.source_updated_at > customer_watermark AS is_due,
           has_customer AND is_due AS merges_customer,
           has_customer AND has_product AND (is_due OR p.source_updated_at > product_watermark) AS merges_product
    FROM sales s
    LEFT JOIN customers c ON c.run_no = s.run_no AND c.customer_id = s.customer_id
    LEFT JOIN products p ON p.run_no = s.run_no AND p.product_id = s.product_id
    LEFT JOIN marks ON marks.run_no = s.run_no - 1
),
kept AS (
    SELECT *, last_value(if(merges_customer, amount, NULL) IGNORE NULLS) OVER so_far AS customer_amount,
           last_value(if(merges_product, amount, NULL) IGNORE NULLS) OVER so_far AS product_amount
    FROM judged
    WINDOW so_far AS (PARTITION BY sales_id ORDER BY run_no)
)
SELECT delivery AS batch_no, sales_watermark, customer_watermark, product_watermark,
       count(*) FILTER (merges_customer) AS customer_rows_merged, count(*) FILTER (merges_product) AS product_rows_merged,
       count(*) FILTER (NOT has_customer) AS customer_parked, count(*) FILTER (NOT has_product) AS product_parked,
       sum(customer_amount[1])::DECIMAL(24, 2) AS customer_total, sum(product_amount[1])::DECIMAL(24, 2) AS product_total
FROM marks LEFT JOIN kept USING (run_no)
WHERE delivery IS NOT NULL
GROUP BY ALL
