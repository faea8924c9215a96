-- Each sale's newest remaining row under the newest remaining names, and whether it stands in.
WITH loaded AS (
    SELECT *, source_system = 'north' AND date_trunc('month', landed_at) = '2024-11-01' AS withdrawn
    FROM bronze_sales
    WHERE branch_id IS NOT NULL AND dealer_id IS NOT NULL
      AND model_id IS NOT NULL AND date_id IS NOT NULL
), outcomes AS (
    SELECT branch_id, dealer_id, model_id, date_id, withdrawn AS restored FROM loaded
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), sales AS (
    SELECT * FROM loaded WHERE NOT withdrawn
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), branch_names AS (
    SELECT branch_id, branch_name FROM sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), dealer_names AS (
    SELECT dealer_id, dealer_name FROM sales
    QUALIFY row_number() OVER (
        PARTITION BY dealer_id
        ORDER BY modified_at DESC, row_id DESC) = 1
)
SELECT branch_id, dealer_id, model_id, date_id, b.branch_name, d.dealer_name,
       revenue, units_sold, restored
FROM sales
JOIN outcomes USING (branch_id, dealer_id, model_id, date_id)
JOIN branch_names b USING (branch_id)
JOIN dealer_names d USING (dealer_id)
