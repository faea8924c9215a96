-- Each cleaned sale under the newest names of its branch and dealer.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), branch_names AS (
    SELECT branch_id, branch_name FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), dealer_names AS (
    SELECT dealer_id, dealer_name FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY dealer_id
        ORDER BY modified_at DESC, row_id DESC) = 1
)
SELECT branch_id, dealer_id, model_id, date_id, b.branch_name, d.dealer_name,
       split_part(model_id, '-', 1) AS model_category,
       revenue, units_sold, revenue / nullif(units_sold, 0) AS rev_per_unit
FROM sales LEFT JOIN branch_names b USING (branch_id) LEFT JOIN dealer_names d USING (dealer_id)
