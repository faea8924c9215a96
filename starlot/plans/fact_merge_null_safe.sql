-- The stored fact after an upsert in which null keys match each other.
WITH keyed AS (
    SELECT *, revenue / nullif(units_sold, 0) AS rev_per_unit
    FROM bronze_sales
    LEFT JOIN (SELECT branch_id, min(dim_branch_key) AS dim_branch_key
               FROM stored_branch GROUP BY ALL) USING (branch_id)
    LEFT JOIN (SELECT dealer_id, min(dim_dealer_key) AS dim_dealer_key
               FROM stored_dealer GROUP BY ALL) USING (dealer_id)
    LEFT JOIN (SELECT model_id, min(dim_model_key) AS dim_model_key
               FROM stored_model GROUP BY ALL) USING (model_id)
    LEFT JOIN (SELECT date_id, min(dim_date_key) AS dim_date_key
               FROM stored_date GROUP BY ALL) USING (date_id)
    QUALIFY row_number() OVER (
        PARTITION BY dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key
        ORDER BY modified_at DESC, row_id DESC) = 1
)
SELECT CASE WHEN s.row_id IS NULL THEN f.revenue ELSE s.revenue END AS revenue,
       CASE WHEN s.row_id IS NULL THEN f.units_sold ELSE s.units_sold END AS units_sold,
       CASE WHEN s.row_id IS NULL THEN f.rev_per_unit ELSE s.rev_per_unit END AS rev_per_unit,
       coalesce(f.dim_branch_key, s.dim_branch_key) AS dim_branch_key,
       coalesce(f.dim_dealer_key, s.dim_dealer_key) AS dim_dealer_key,
       coalesce(f.dim_model_key, s.dim_model_key) AS dim_model_key,
       coalesce(f.dim_date_key, s.dim_date_key) AS dim_date_key
FROM stored_fact f FULL JOIN keyed s
  ON f.dim_branch_key IS NOT DISTINCT FROM s.dim_branch_key
 AND f.dim_dealer_key IS NOT DISTINCT FROM s.dim_dealer_key
 AND f.dim_model_key IS NOT DISTINCT FROM s.dim_model_key
 AND f.dim_date_key IS NOT DISTINCT FROM s.dim_date_key
