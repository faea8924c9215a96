-- The inserts and real updates that merging the fully keyed sales would make.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), keyed AS (
    SELECT * FROM sales
    JOIN (SELECT branch_id, min(dim_branch_key) AS dim_branch_key
          FROM stored_branch GROUP BY ALL) USING (branch_id)
    JOIN (SELECT dealer_id, min(dim_dealer_key) AS dim_dealer_key
          FROM stored_dealer GROUP BY ALL) USING (dealer_id)
    JOIN (SELECT model_id, min(dim_model_key) AS dim_model_key
          FROM stored_model GROUP BY ALL) USING (model_id)
    JOIN (SELECT date_id, min(dim_date_key) AS dim_date_key
          FROM stored_date GROUP BY ALL) USING (date_id)
)
SELECT dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key,
       CASE WHEN f.dim_date_key IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
       f.revenue AS old_revenue, f.units_sold AS old_units,
       s.revenue AS new_revenue, s.units_sold AS new_units
FROM keyed s LEFT JOIN stored_fact f USING (dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key)
WHERE f.dim_date_key IS NULL
   OR f.revenue IS DISTINCT FROM s.revenue OR f.units_sold IS DISTINCT FROM s.units_sold
