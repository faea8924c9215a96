-- The raw feed with its units as text.
SELECT row_id, branch_id, dealer_id, model_id, revenue, units_sold::VARCHAR AS units_sold, date_id,
       sale_day, sale_month, sale_year, branch_name, dealer_name, product_name
FROM bronze_sales
