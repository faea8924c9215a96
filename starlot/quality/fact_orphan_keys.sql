-- Fact keys that are null or absent from their dimension.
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
)
SELECT dim_name, member_key AS orphan_key, count(*) AS fact_rows,
       coalesce(sum(revenue), 0)::BIGINT AS total_revenue
FROM used ANTI JOIN members USING (dim_name, member_key)
GROUP BY ALL
