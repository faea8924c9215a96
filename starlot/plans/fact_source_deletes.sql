-- The stored fact without the sales whose last cancellation no later feed row undoes.
WITH cancelled AS (
    SELECT branch_id, dealer_id, model_id, date_id
    FROM cancellations LEFT JOIN bronze_sales USING (branch_id, dealer_id, model_id, date_id)
    GROUP BY branch_id, dealer_id, model_id, date_id
    HAVING max(modified_at) IS NULL OR max(modified_at) <= max(cancelled_at)
)
SELECT stored_fact.*
FROM stored_fact
LEFT JOIN stored_branch USING (dim_branch_key)
LEFT JOIN stored_dealer USING (dim_dealer_key)
LEFT JOIN stored_model USING (dim_model_key)
LEFT JOIN stored_date USING (dim_date_key)
ANTI JOIN cancelled USING (branch_id, dealer_id, model_id, date_id)
