-- The monthly dealer summary of the first delivery and of all rows, each computed from scratch.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), early_sales AS (
    SELECT * FROM bronze_sales WHERE landed_at < TIMESTAMP '2024-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
)
SELECT dealer_id, sale_year, sale_month,
       count(*) FILTER (early) AS old_count,
       coalesce(sum(revenue) FILTER (early), 0)::BIGINT AS old_revenue,
       count(*) FILTER (NOT early) AS new_count,
       coalesce(sum(revenue) FILTER (NOT early), 0)::BIGINT AS new_revenue
FROM (SELECT *, true AS early FROM early_sales UNION ALL SELECT *, false FROM sales)
GROUP BY ALL
