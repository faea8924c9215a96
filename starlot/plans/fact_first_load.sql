-- Each cleaned sale with every combination of its dimension keys.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
)
SELECT revenue, units_sold, revenue / nullif(units_sold, 0) AS rev_per_unit,
       dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key
FROM sales
LEFT JOIN stored_branch USING (branch_id)
LEFT JOIN stored_dealer USING (dealer_id)
LEFT JOIN stored_model USING (model_id)
LEFT JOIN stored_date USING (date_id)
