-- Each cleaned sale once, with -1 for the key of a null or unknown id.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), keyed AS (
    SELECT * FROM sales
    LEFT JOIN (SELECT branch_id, min(dim_branch_key) AS dim_branch_key
               FROM stored_branch GROUP BY ALL) USING (branch_id)
    LEFT JOIN (SELECT dealer_id, min(dim_dealer_key) AS dim_dealer_key
               FROM stored_dealer GROUP BY ALL) USING (dealer_id)
    LEFT JOIN (SELECT model_id, min(dim_model_key) AS dim_model_key
               FROM stored_model GROUP BY ALL) USING (model_id)
    LEFT JOIN (SELECT date_id, min(dim_date_key) AS dim_date_key
               FROM stored_date GROUP BY ALL) USING (date_id)
)
SELECT branch_id, dealer_id, model_id, date_id,
       coalesce(k.dim_branch_key, -1) AS dim_branch_key,
       coalesce(k.dim_dealer_key, -1) AS dim_dealer_key,
       coalesce(k.dim_model_key, -1) AS dim_model_key,
       coalesce(k.dim_date_key, -1) AS dim_date_key,
       revenue, units_sold,
       (k.dim_branch_key IS NULL)::INT + (k.dim_dealer_key IS NULL)::INT
       + (k.dim_model_key IS NULL)::INT + (k.dim_date_key IS NULL)::INT AS unknown_count
FROM keyed k
