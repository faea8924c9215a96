-- Each dealer's revenue per month, year to date and over three calendar months.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), months AS (
    SELECT dealer_id, sale_year, sale_month, coalesce(sum(revenue), 0)::BIGINT AS month_revenue
    FROM sales WHERE sale_year BETWEEN 1900 AND 9999 AND sale_month BETWEEN 1 AND 12 GROUP BY ALL
), paired AS (
    SELECT m.*, e.month_revenue AS earlier_revenue,
           (m.sale_year - e.sale_year) * 12 + m.sale_month - e.sale_month AS months_back
    FROM months m JOIN months e USING (dealer_id)
)
SELECT dealer_id, sale_year, sale_month, month_revenue,
       sum(earlier_revenue) FILTER (months_back < sale_month)::BIGINT AS ytd_revenue,
       sum(earlier_revenue) FILTER (months_back <= 2)::BIGINT AS trailing_revenue
FROM paired
WHERE months_back >= 0
GROUP BY ALL
