-- Each branch and dealer pair of id and name, beside the stored rows with that id.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), pairs AS (
    SELECT *, count(*) OVER (PARTITION BY dim_name, member_id) AS name_count
    FROM (SELECT 'branch' AS dim_name, branch_id AS member_id, branch_name AS member_name FROM sales
          UNION SELECT 'dealer', dealer_id, dealer_name FROM sales)
), members (dim_name, member_id, stored_key, stored_name) AS (
    SELECT 'branch', branch_id, dim_branch_key, branch_name FROM stored_branch
    UNION ALL SELECT 'dealer', dealer_id, dim_dealer_key, dealer_name FROM stored_dealer
)
SELECT dim_name, member_id, member_name, stored_key, stored_name,
       CASE WHEN stored_key IS NULL THEN 'new'
            WHEN member_name IS NOT DISTINCT FROM stored_name THEN 'same'
            ELSE 'renamed' END AS verdict,
       name_count
FROM pairs LEFT JOIN members USING (dim_name, member_id)
