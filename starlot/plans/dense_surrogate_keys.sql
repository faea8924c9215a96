-- The ids that the dimensions lack, numbered on from the greatest stored key.
WITH ids AS (
    SELECT 'branch' AS dim_name, branch_id AS member_id FROM bronze_sales
    UNION ALL SELECT 'dealer', dealer_id FROM bronze_sales
    UNION ALL SELECT 'model', model_id FROM bronze_sales
    UNION ALL SELECT 'date', date_id FROM bronze_sales
), members (dim_name, member_id, member_key) AS (
    SELECT 'branch', branch_id, dim_branch_key FROM stored_branch
    UNION ALL SELECT 'dealer', dealer_id, dim_dealer_key FROM stored_dealer
    UNION ALL SELECT 'model', model_id, dim_model_key FROM stored_model
    UNION ALL SELECT 'date', date_id, dim_date_key FROM stored_date
), unknown AS (
    SELECT * FROM ids WHERE member_id IS NOT NULL EXCEPT SELECT dim_name, member_id FROM members
)
SELECT *, (SELECT coalesce(max(member_key), 0) FROM members m WHERE m.dim_name = unknown.dim_name)
          + row_number() OVER (PARTITION BY dim_name ORDER BY member_id) AS member_key
FROM unknown
