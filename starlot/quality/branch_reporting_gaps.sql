-- Gaps of more than 90 days between a branch's landing days, or after its last.
WITH days AS (
    SELECT *, lead(last_day) OVER (PARTITION BY branch_id ORDER BY last_day) AS next_day
    FROM (SELECT DISTINCT branch_id, landed_at::DATE AS last_day FROM bronze_sales)
)
SELECT *, (coalesce(next_day, (SELECT max(last_day) FROM days)) - last_day)::INT AS gap_days
FROM days
WHERE branch_id IS NOT NULL AND gap_days > 90
