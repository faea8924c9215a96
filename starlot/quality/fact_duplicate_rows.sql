-- Fact rows that share four non-null keys with another.
SELECT revenue, units_sold, rev_per_unit,
       dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key,
       count(*) OVER (
           PARTITION BY dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key) AS key_rows
FROM stored_fact
WHERE dim_branch_key IS NOT NULL AND dim_dealer_key IS NOT NULL
  AND dim_model_key IS NOT NULL AND dim_date_key IS NOT NULL
QUALIFY key_rows > 1
