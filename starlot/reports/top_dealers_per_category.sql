-- The ten leading dealers of each year and category, ties included.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), totals AS (
    SELECT sale_year, split_part(model_id, '-', 1) AS model_category, dealer_id,
           coalesce(sum(revenue), 0)::BIGINT AS total_revenue
    FROM sales WHERE sale_year IS NOT NULL AND model_id IS NOT NULL AND dealer_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (market ORDER BY total_revenue DESC)::INT AS revenue_rank,
       total_revenue / nullif(sum(total_revenue) OVER market, 0) AS revenue_share
FROM totals
WINDOW market AS (PARTITION BY sale_year, model_category)
QUALIFY revenue_rank <= 10
