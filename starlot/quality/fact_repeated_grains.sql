-- Key combinations, nulls equal, found in more than one fact row.
SELECT dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key, count(*) AS fact_rows
FROM stored_fact GROUP BY ALL HAVING count(*) > 1
