-- Revenue per month by each sale's first arrival and by its final version.
WITH versions AS (
    SELECT sale_year, sale_month, revenue, first_value(revenue) OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id ORDER BY landed_at, row_id) AS reported
    FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
)
SELECT sale_year, sale_month, count(*) AS sale_count,
       count(*) FILTER (reported IS DISTINCT FROM revenue) AS restated_count,
       coalesce(sum(reported), 0)::BIGINT AS first_revenue,
       coalesce(sum(revenue), 0)::BIGINT AS final_revenue,
       sum(abs(coalesce(revenue, 0) - coalesce(reported, 0)))::BIGINT AS gross_change
FROM versions
GROUP BY ALL
