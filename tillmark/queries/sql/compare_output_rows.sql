-- uses: customer_sales_merged customer_sales_rebuilt
SELECT sales_id,
       CASE WHEN r.loaded_at IS NULL THEN 'only_incremental' WHEN i.loaded_at IS NULL THEN 'only_rebuilt' ELSE 'changed' END
           AS difference,
       CASE WHEN difference = 'changed' THEN concat_ws(',',
           if(i.order_number IS DISTINCT FROM r.order_number, 'order_number', NULL),
           if(i.customer_id IS DISTINCT FROM r.customer_id, 'customer_id', NULL),
           if(i.customer_name IS DISTINCT FROM r.customer_name, 'customer_name', NULL),
           if(i.customer_email IS DISTINCT FROM r.customer_email, 'customer_email', NULL),
           if(i.region_id IS DISTINCT FROM r.region_id, 'region_id', NULL),
           if(i.sales_date IS DISTINCT FROM r.sales_date, 'sales_date', NULL),
           if(i.quantity IS DISTINCT FROM r.quantity, 'quantity', NULL),
           if(i.sales_amount IS DISTINCT FROM r.sales_amount, 'sales_amount', NULL),
           if(i.source_updated_at IS DISTINCT FROM r.source_updated_at, 'source_updated_at', NULL)) END AS changed_columns
FROM customer_sales_merged i FULL JOIN customer_sales_rebuilt r USING (sales_id)
WHERE changed_columns IS DISTINCT FROM ''
