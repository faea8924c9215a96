-- The stored fact with the first quarter of 2024 replaced by the feed's sales.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), period AS (
    SELECT * FROM stored_date WHERE date_id BETWEEN 'DT21462' AND 'DT21552'
)
SELECT revenue, units_sold, rev_per_unit,
       dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key, false AS rebuilt
FROM stored_fact ANTI JOIN period USING (dim_date_key)
UNION ALL
SELECT revenue, units_sold, revenue / nullif(units_sold, 0),
       dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key, true
FROM sales
LEFT JOIN (SELECT branch_id, min(dim_branch_key) AS dim_branch_key
           FROM stored_branch GROUP BY ALL) USING (branch_id)
LEFT JOIN (SELECT dealer_id, min(dim_dealer_key) AS dim_dealer_key
           FROM stored_dealer GROUP BY ALL) USING (dealer_id)
LEFT JOIN (SELECT model_id, min(dim_model_key) AS dim_model_key
           FROM stored_model GROUP BY ALL) USING (model_id)
LEFT JOIN (SELECT date_id, min(dim_date_key) AS dim_date_key
           FROM stored_date GROUP BY ALL) USING (date_id)
WHERE date_id IN (SELECT date_id FROM period)
