-- The newest row of each sale within each of two deliveries.
SELECT CASE WHEN landed_at < TIMESTAMP '2024-07-01' THEN 1 ELSE 2 END AS run_no,
       branch_id, dealer_id, model_id, revenue, units_sold, date_id,
       sale_day, sale_month, sale_year, branch_name, dealer_name, product_name,
       split_part(model_id, '-', 1) AS model_category, revenue / nullif(units_sold, 0) AS rev_per_unit
FROM bronze_sales
QUALIFY row_number() OVER (
    PARTITION BY run_no, branch_id, dealer_id, model_id, date_id
    ORDER BY modified_at DESC, row_id DESC) = 1
