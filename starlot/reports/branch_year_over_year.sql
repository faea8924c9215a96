-- Each branch's yearly totals beside those of the year before.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), years AS (
    SELECT branch_id, sale_year, coalesce(sum(units_sold), 0)::BIGINT AS total_units,
           coalesce(sum(revenue), 0)::BIGINT AS total_revenue
    FROM sales WHERE branch_id IS NOT NULL AND sale_year IS NOT NULL GROUP BY ALL
)
SELECT y.*, p.total_units AS prior_units, p.total_revenue AS prior_revenue,
       CASE WHEN p.total_revenue > 0
            THEN (y.total_revenue - p.total_revenue) / p.total_revenue END AS revenue_growth
FROM years y
LEFT JOIN years p ON p.branch_id = y.branch_id AND p.sale_year = y.sale_year::BIGINT - 1
