SELECT product_id, p.unit_price AS list_price, count(*) AS sale_count,
       count(*) FILTER (s.unit_price <> p.unit_price) AS off_list_count,
       sum(quantity * p.unit_price)::DECIMAL(24, 2) AS list_amount,
       sum(quantity * (s.unit_price - p.unit_price))::DECIMAL(24, 2) AS price_variance,
       sum(discount_amount)::DECIMAL(24, 2) AS total_discount,
       (list_amount + price_variance - total_discount)::DECIMAL(24, 2) AS net_amount
FROM sales_source s JOIN dim_product_source p USING (product_id)
WHERE quantity + s.unit_price + discount_amount + p.unit_price IS NOT NULL
GROUP BY product_id, p.unit_price
