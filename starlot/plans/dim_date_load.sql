-- The date dimension after the feed's members are upserted. New keys follow the order of the ids.
WITH members AS (
    SELECT date_id FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
)
SELECT s.date_id,
       dim_date_key, dim_date_key AS prior_key,
       CASE WHEN m.date_id IS NULL THEN 'kept' ELSE 'matched' END AS outcome
FROM stored_date s LEFT JOIN members m ON s.date_id = m.date_id
UNION ALL
SELECT *, (SELECT coalesce(max(dim_date_key), 0) FROM stored_date)
          + row_number() OVER (ORDER BY date_id NULLS FIRST), NULL, 'inserted'
FROM members ANTI JOIN stored_date USING (date_id)
