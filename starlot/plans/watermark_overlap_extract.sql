-- The newest row of each sale among those past their source's mark less 72 hours.
WITH marks AS (
    SELECT source_system, max(high_mark) AS mark
    FROM extract_runs WHERE run_status = 'succeeded' GROUP BY ALL
)
SELECT row_id, branch_id, dealer_id, model_id, revenue, units_sold, date_id,
       sale_day, sale_month, sale_year, branch_name, dealer_name, product_name,
       source_system, modified_at, coalesce(modified_at <= mark, false) AS in_overlap
FROM bronze_sales LEFT JOIN marks USING (source_system)
WHERE mark IS NULL OR modified_at > mark - INTERVAL 72 HOUR
QUALIFY row_number() OVER (
    PARTITION BY branch_id, dealer_id, model_id, date_id
    ORDER BY modified_at DESC, row_id DESC) = 1
