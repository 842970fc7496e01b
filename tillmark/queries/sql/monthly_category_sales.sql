-- uses: product_sales_full
WITH months AS (
    SELECT category, date_trunc('month', sales_date)::DATE AS sales_month, count(*) AS total_orders,
           sum(quantity)::BIGINT AS total_quantity, sum(sales_amount)::DECIMAL(24, 2) AS total_sales_amount
    FROM product_sales_full
    WHERE sales_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       (sum(m.total_sales_amount) OVER (PARTITION BY m.category, year(m.sales_month) ORDER BY m.sales_month))::DECIMAL(24, 2)
           AS year_to_date_amount,
       earlier.total_sales_amount AS prior_year_amount
FROM months m
LEFT JOIN months earlier
    ON earlier.category IS NOT DISTINCT FROM m.category AND earlier.sales_month = m.sales_month - INTERVAL 12 MONTH
