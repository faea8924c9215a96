-- Branch keys found in more than one fact row.
SELECT dim_branch_key, count(*) AS fact_rows FROM stored_fact GROUP BY ALL HAVING count(*) > 1
