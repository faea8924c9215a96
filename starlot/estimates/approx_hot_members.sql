-- The members named by at least 1% of the rows.
WITH ids AS (
    SELECT 'branch' AS dim_name, branch_id AS member_id FROM bronze_sales
    UNION ALL SELECT 'dealer', dealer_id FROM bronze_sales
    UNION ALL SELECT 'model', model_id FROM bronze_sales
    UNION ALL SELECT 'date', date_id FROM bronze_sales
)
SELECT dim_name, member_id, count(*) AS row_estimate
FROM ids
WHERE member_id IS NOT NULL
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM bronze_sales)
