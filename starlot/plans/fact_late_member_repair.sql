-- Each cleaned sale once, keyed after new members were added in the order of their ids. Only null
-- ids keep the key -1.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), held (dim_name, id, member_key) AS (
    SELECT 'branch', branch_id, dim_branch_key FROM stored_branch
    UNION ALL SELECT 'dealer', dealer_id, dim_dealer_key FROM stored_dealer
    UNION ALL SELECT 'model', model_id, dim_model_key FROM stored_model
    UNION ALL SELECT 'date', date_id, dim_date_key FROM stored_date
), named AS (
    SELECT DISTINCT unnest(['branch', 'dealer', 'model', 'date']) AS dim_name,
                    unnest([branch_id, dealer_id, model_id, date_id]) AS id
    FROM sales
), members (dim_name, id, member_key) AS (
    SELECT dim_name, id, min(member_key) FROM held GROUP BY ALL
    UNION ALL
    SELECT dim_name, id,
           coalesce(last_key, 0) + row_number() OVER (PARTITION BY dim_name ORDER BY id)
    FROM (FROM named ANTI JOIN held USING (dim_name, id) WHERE id IS NOT NULL)
    LEFT JOIN (SELECT dim_name, max(member_key) AS last_key FROM held GROUP BY ALL) USING (dim_name)
)
SELECT branch_id, dealer_id, model_id, date_id,
       coalesce(b.member_key, -1) AS dim_branch_key, coalesce(d.member_key, -1) AS dim_dealer_key,
       coalesce(m.member_key, -1) AS dim_model_key, coalesce(t.member_key, -1) AS dim_date_key,
       revenue, units_sold,
       (branch_id IS NULL)::INT + (dealer_id IS NULL)::INT
       + (model_id IS NULL)::INT + (date_id IS NULL)::INT AS unknown_count
FROM sales
LEFT JOIN (FROM members WHERE dim_name = 'branch') b ON b.id = branch_id
LEFT JOIN (FROM members WHERE dim_name = 'dealer') d ON d.id = dealer_id
LEFT JOIN (FROM members WHERE dim_name = 'model') m ON m.id = model_id
LEFT JOIN (FROM members WHERE dim_name = 'date') t ON t.id = date_id
