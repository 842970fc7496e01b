SELECT sales_id, (quantity <= 0) IS TRUE AS bad_quantity, (unit_price < 0) IS TRUE AS bad_price,
       (discount_amount < 0) IS TRUE AS negative_discount,
       (discount_amount > quantity * unit_price) IS TRUE AS excess_discount
FROM sales_source
WHERE bad_quantity OR bad_price OR negative_discount OR excess_discount
