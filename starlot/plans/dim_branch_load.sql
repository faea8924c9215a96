-- The branch dimension after the feed's members are upserted. New keys follow the order of the
-- ids.
WITH members AS (
    SELECT branch_id, branch_name FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id
        ORDER BY modified_at DESC, row_id DESC) = 1
)
SELECT s.branch_id,
       CASE WHEN m.branch_id IS NULL THEN s.branch_name ELSE m.branch_name END AS branch_name,
       dim_branch_key, dim_branch_key AS prior_key,
       CASE WHEN m.branch_id IS NULL THEN 'kept' ELSE 'matched' END AS outcome
FROM stored_branch s LEFT JOIN members m ON s.branch_id = m.branch_id
UNION ALL
SELECT *, (SELECT coalesce(max(dim_branch_key), 0) FROM stored_branch)
          + row_number() OVER (ORDER BY branch_id NULLS FIRST), NULL, 'inserted'
FROM members ANTI JOIN stored_branch USING (branch_id)
