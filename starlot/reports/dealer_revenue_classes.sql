-- Dealers placed by revenue and classed by the share of those before them.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), totals AS (
    SELECT dealer_id, sum(revenue)::BIGINT AS total_revenue
    FROM sales WHERE dealer_id IS NOT NULL GROUP BY ALL HAVING sum(revenue) > 0
), placed AS (
    SELECT *, row_number() OVER best_first AS place,
           sum(total_revenue) OVER best_first AS so_far, sum(total_revenue) OVER () AS overall
    FROM totals
    WINDOW best_first AS (ORDER BY total_revenue DESC, dealer_id)
)
SELECT dealer_id, total_revenue, place, so_far / overall AS cumulative_share,
       CASE WHEN 100 * (so_far - total_revenue) < 80 * overall THEN 'A'
            WHEN 100 * (so_far - total_revenue) < 95 * overall THEN 'B'
            ELSE 'C' END AS revenue_class
FROM placed
