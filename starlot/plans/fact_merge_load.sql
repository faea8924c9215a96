-- The stored fact after the keyed sales are upserted. A null key matches nothing.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), keyed AS (
    SELECT *, revenue / nullif(units_sold, 0) AS rev_per_unit
    FROM sales
    LEFT JOIN stored_branch USING (branch_id)
    LEFT JOIN stored_dealer USING (dealer_id)
    LEFT JOIN stored_model USING (model_id)
    LEFT JOIN stored_date USING (date_id)
)
SELECT CASE WHEN s.row_id IS NULL THEN f.revenue ELSE s.revenue END AS revenue,
       CASE WHEN s.row_id IS NULL THEN f.units_sold ELSE s.units_sold END AS units_sold,
       CASE WHEN s.row_id IS NULL THEN f.rev_per_unit ELSE s.rev_per_unit END AS rev_per_unit,
       dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key,
       CASE WHEN s.row_id IS NULL THEN 'kept' ELSE 'matched' END AS outcome
FROM stored_fact f LEFT JOIN keyed s USING (dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key)
UNION ALL
SELECT revenue, units_sold, rev_per_unit,
       dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key, 'inserted'
FROM keyed ANTI JOIN stored_fact USING (dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key)
