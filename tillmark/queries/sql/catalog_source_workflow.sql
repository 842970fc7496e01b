-- uses: first_build_rows customer_parking_merged product_parking_merged built_tables
WITH views(relation_name, source_name) AS (
    VALUES ('stg_sales_source', 'sales'), ('int_sales_customer_status', 'sales'),
           ('stg_customer_source', 'customer'), ('stg_product_source', 'product')
),
source_rows AS (
    SELECT false AS is_updated, 'sales' AS source_name, source_updated_at AS stamp FROM sales_source
    UNION ALL SELECT false, 'customer', source_updated_at FROM dim_customer_source
    UNION ALL SELECT false, 'product', source_updated_at FROM dim_product_source
    UNION ALL SELECT true, 'sales', source_updated_at FROM current_sales
    UNION ALL SELECT true, 'customer', source_updated_at FROM current_customers
    UNION ALL SELECT true, 'product', source_updated_at FROM current_products
),
watermarks AS (
    SELECT max(stamp) FILTER (source_name = 'sales') AS sales, max(stamp) FILTER (source_name = 'customer') AS customer,
           max(stamp) FILTER (source_name = 'product') AS product
    FROM source_rows WHERE NOT is_updated
),
affected AS (
    SELECT sales_id, customer_id, s.product_id, s.source_updated_at AS stamp,
           quantity * s.unit_price - discount_amount AS amount,
           s.source_updated_at > w.sales OR c.source_updated_at > w.customer AS for_customer,
           p.product_id IS NOT NULL AND (for_customer OR p.source_updated_at > w.product) AS for_product
    FROM watermarks w, current_sales s JOIN current_customers c USING (customer_id)
    LEFT JOIN current_products p ON p.product_id = s.product_id
),
merged AS (
    FROM (SELECT 'customer' AS lookup, 1 AS run, sales_id, customer_id AS id, source_updated_at AS stamp, sales_amount
          FROM customer_sales_full
          UNION ALL SELECT 'product', 1, sales_id, product_id, source_updated_at, sales_amount FROM product_sales_full
          UNION ALL SELECT 'customer', 2, sales_id, customer_id, stamp, amount FROM affected WHERE for_customer
          UNION ALL SELECT 'product', 2, sales_id, product_id, stamp, amount FROM affected WHERE for_product)
    QUALIFY run = max(run) OVER (PARTITION BY lookup, sales_id)
),
all_rows AS (
    SELECT is_updated, relation_name, stamp, NULL::DECIMAL(14, 2) AS amount FROM views JOIN source_rows USING (source_name)
    UNION ALL SELECT false, 'park_sales_missing_customer', source_updated_at, NULL FROM park_missing_customer_first
    UNION ALL SELECT false, 'park_sales_missing_product', source_updated_at, NULL FROM park_missing_product_first
    UNION ALL SELECT false, 'stg_customer_sales', source_updated_at, sales_amount FROM customer_sales_full
    UNION ALL SELECT false, 'stg_product_sales', source_updated_at, sales_amount FROM product_sales_full
    UNION ALL SELECT false, 'rpt_customer_sales_summary', updated_at, total_sales_amount FROM customer_summary
    UNION ALL SELECT false, 'rpt_product_sales_summary', updated_at, total_sales_amount FROM product_summary
    UNION ALL SELECT true, 'park_sales_missing_customer', source_updated_at, NULL FROM customer_parking_merged
    UNION ALL SELECT true, 'park_sales_missing_product', source_updated_at, NULL FROM product_parking_merged
    UNION ALL SELECT true, 'stg_' || lookup || '_sales', stamp, sales_amount FROM merged
    UNION ALL SELECT true, 'rpt_' || lookup || '_sales_summary', TIMESTAMP '2026-04-01', sum(sales_amount)
              FROM merged GROUP BY lookup, id
),
readings AS (
    SELECT unnest(['built', 'delivered', 'refreshed']) AS stage, relation_name, unnest([false, is_view, true]) AS is_updated
    FROM (SELECT relation_name, true AS is_view FROM views UNION ALL SELECT table_name, false FROM built_tables)
)
SELECT stage, relation_name, count(all_rows.is_updated) AS row_count, max(stamp) AS newest_stamp,
       sum(amount)::DECIMAL(24, 2) AS total_amount
FROM readings LEFT JOIN all_rows USING (relation_name, is_updated)
GROUP BY stage, relation_name
