-- Ids that share their trimmed, upper-case form with another, and the commonest of each.
WITH ids AS (
    SELECT 'branch' AS dim_name, branch_id AS member_id FROM bronze_sales
    UNION ALL SELECT 'dealer', dealer_id FROM bronze_sales
    UNION ALL SELECT 'model', model_id FROM bronze_sales
    UNION ALL SELECT 'date', date_id FROM bronze_sales
), spellings AS (
    SELECT dim_name, member_id,
           translate(trim(member_id, ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal_id,
           count(*) AS row_count
    FROM ids GROUP BY ALL
)
SELECT *, first_value(member_id) OVER (
    PARTITION BY dim_name, normal_id ORDER BY row_count DESC, member_id) AS preferred_id
FROM spellings
WHERE normal_id <> ''
QUALIFY count(*) OVER (PARTITION BY dim_name, normal_id) > 1
