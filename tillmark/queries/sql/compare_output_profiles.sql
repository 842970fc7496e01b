-- uses: customer_sales_merged customer_sales_rebuilt
WITH sides AS (
    SELECT 'incremental' AS side, * EXCLUDE (loaded_at) FROM customer_sales_merged
    UNION ALL SELECT 'rebuilt', * EXCLUDE (loaded_at, is_affected) FROM customer_sales_rebuilt
),
metrics AS (
    UNPIVOT (
        SELECT name, count(side) AS row_count, count(DISTINCT sales_id) AS distinct_keys,
               coalesce(sum(quantity), 0)::BIGINT AS sum_quantity, coalesce(sum(sales_amount), 0) AS sum_sales_amount,
               count(side) - count(COLUMNS(sides.* EXCLUDE (side))) AS "nulls_\0"
        FROM (VALUES ('incremental'), ('rebuilt')) outputs(name) LEFT JOIN sides ON side = name
        GROUP BY name
    ) ON COLUMNS(* EXCLUDE (name)) INTO NAME metric VALUE figure
)
SELECT metric, (max(figure) FILTER (name = 'incremental'))::DECIMAL(24, 2) AS incremental_value,
       (max(figure) FILTER (name = 'rebuilt'))::DECIMAL(24, 2) AS rebuilt_value,
       incremental_value = rebuilt_value AS is_equal
FROM metrics
GROUP BY metric
