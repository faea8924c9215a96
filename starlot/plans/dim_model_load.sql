-- The model dimension after the feed's members are upserted. New keys follow the order of the ids.
WITH members AS (
    SELECT model_id, split_part(model_id, '-', 1) AS model_category FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY model_id
        ORDER BY modified_at DESC, row_id DESC) = 1
)
SELECT s.model_id,
       CASE WHEN m.model_id IS NULL THEN s.model_category ELSE m.model_category END AS model_category,
       dim_model_key, dim_model_key AS prior_key,
       CASE WHEN m.model_id IS NULL THEN 'kept' ELSE 'matched' END AS outcome
FROM stored_model s LEFT JOIN members m ON s.model_id = m.model_id
UNION ALL
SELECT *, (SELECT coalesce(max(dim_model_key), 0) FROM stored_model)
          + row_number() OVER (ORDER BY model_id NULLS FIRST), NULL, 'inserted'
FROM members ANTI JOIN stored_model USING (model_id)
