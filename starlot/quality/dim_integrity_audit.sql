-- Size, null ids, repeated ids, unused rows and next key of each dimension.
WITH members (dim_name, member_id, member_key) AS (
    SELECT 'branch', branch_id, dim_branch_key FROM stored_branch
    UNION ALL SELECT 'dealer', dealer_id, dim_dealer_key FROM stored_dealer
    UNION ALL SELECT 'model', model_id, dim_model_key FROM stored_model
    UNION ALL SELECT 'date', date_id, dim_date_key FROM stored_date
), used (dim_name, member_key, revenue) AS (
    SELECT 'branch', dim_branch_key, revenue FROM stored_fact
    UNION ALL SELECT 'dealer', dim_dealer_key, revenue FROM stored_fact
    UNION ALL SELECT 'model', dim_model_key, revenue FROM stored_fact
    UNION ALL SELECT 'date', dim_date_key, revenue FROM stored_fact
), marked AS (
    SELECT *, count(*) OVER (PARTITION BY dim_name, member_id) > 1 AS repeated,
           NOT EXISTS (FROM used u
                       WHERE u.dim_name = m.dim_name AND u.member_key = m.member_key) AS unused
    FROM members m
)
SELECT dim_name, count(member_key) AS member_rows,
       count(member_key) - count(member_id) AS null_id_rows,
       count(DISTINCT member_id) FILTER (repeated) AS repeated_ids,
       count(*) FILTER (unused) AS unused_rows, coalesce(max(member_key), 0) + 1 AS next_key
FROM (SELECT unnest(['branch', 'dealer', 'model', 'date']) AS dim_name)
LEFT JOIN marked USING (dim_name)
GROUP BY ALL
