SELECT * FROM sales_source
