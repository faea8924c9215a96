-- Sales totals for every subset of year, category and dealer.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
)
SELECT grouping(sale_year, model_category, dealer_id)::INT AS rolled_up,
       sale_year, model_category, dealer_id, count(*) AS sale_count,
       coalesce(sum(units_sold), 0)::BIGINT AS total_units,
       coalesce(sum(revenue), 0)::BIGINT AS total_revenue
FROM (SELECT *, split_part(model_id, '-', 1) AS model_category FROM sales)
GROUP BY CUBE (sale_year, model_category, dealer_id)
HAVING count(*) > 0
