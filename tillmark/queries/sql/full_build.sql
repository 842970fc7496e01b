-- uses: built_tables first_build_rows
SELECT table_name, count(id) AS row_count, sum(quantity)::BIGINT AS total_quantity,
       sum(amount)::DECIMAL(24, 2) AS total_amount
FROM built_tables LEFT JOIN first_build_rows USING (table_name)
GROUP BY table_name
