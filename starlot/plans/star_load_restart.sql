-- Each sale with four ids, the load that brought its newest row, and its dealer's newest name.
WITH sales AS (
    SELECT * FROM bronze_sales
    WHERE branch_id IS NOT NULL AND dealer_id IS NOT NULL
      AND model_id IS NOT NULL AND date_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), dealer_names AS (
    SELECT dealer_id, dealer_name FROM sales
    QUALIFY row_number() OVER (
        PARTITION BY dealer_id
        ORDER BY modified_at DESC, row_id DESC) = 1
)
SELECT branch_id, dealer_id, model_id, date_id, d.dealer_name, revenue, units_sold,
       CASE WHEN landed_at < TIMESTAMP '2024-07-01' THEN 1 ELSE 2 END AS load_no
FROM sales JOIN dealer_names d USING (dealer_id)
