-- The fact re-pointed to each id's smallest key, with rows that then share all keys folded.
WITH members (dim_name, member_id, member_key) AS (
    SELECT 'branch', branch_id, dim_branch_key FROM stored_branch
    UNION ALL SELECT 'dealer', dealer_id, dim_dealer_key FROM stored_dealer
    UNION ALL SELECT 'model', model_id, dim_model_key FROM stored_model
    UNION ALL SELECT 'date', date_id, dim_date_key FROM stored_date
), survivors AS (
    SELECT dim_name, member_key, min(member_key) OVER (PARTITION BY dim_name, member_id) AS kept
    FROM members WHERE member_id IS NOT NULL
), repointed AS (
    SELECT coalesce(of_branch.kept, f.dim_branch_key) AS dim_branch_key,
           coalesce(of_dealer.kept, f.dim_dealer_key) AS dim_dealer_key,
           coalesce(of_model.kept, f.dim_model_key) AS dim_model_key,
           coalesce(of_date.kept, f.dim_date_key) AS dim_date_key,
           revenue, units_sold
    FROM stored_fact f
    LEFT JOIN survivors of_branch
      ON of_branch.dim_name = 'branch' AND of_branch.member_key = f.dim_branch_key
    LEFT JOIN survivors of_dealer
      ON of_dealer.dim_name = 'dealer' AND of_dealer.member_key = f.dim_dealer_key
    LEFT JOIN survivors of_model
      ON of_model.dim_name = 'model' AND of_model.member_key = f.dim_model_key
    LEFT JOIN survivors of_date
      ON of_date.dim_name = 'date' AND of_date.member_key = f.dim_date_key
), complete AS (
    SELECT * FROM repointed
    WHERE dim_branch_key IS NOT NULL AND dim_dealer_key IS NOT NULL
      AND dim_model_key IS NOT NULL AND dim_date_key IS NOT NULL
)
SELECT *, count(*) OVER (
    PARTITION BY dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key) AS merged_rows
FROM complete
QUALIFY row_number() OVER (
    PARTITION BY dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key
    ORDER BY revenue DESC NULLS LAST, units_sold DESC NULLS LAST) = 1
UNION ALL
SELECT *, 1 FROM (SELECT * FROM repointed EXCEPT ALL SELECT * FROM complete)
