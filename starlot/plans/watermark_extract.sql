-- The feed rows past their source's mark.
WITH marks AS (
    SELECT source_system, max(high_mark) AS mark
    FROM extract_runs WHERE run_status = 'succeeded' GROUP BY ALL
)
SELECT row_id, branch_id, dealer_id, model_id, revenue, units_sold, date_id,
       sale_day, sale_month, sale_year, branch_name, dealer_name, product_name,
       source_system, modified_at
FROM bronze_sales LEFT JOIN marks USING (source_system)
WHERE mark IS NULL OR modified_at > mark
