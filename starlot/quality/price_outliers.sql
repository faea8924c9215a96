-- Sales priced more than five times above or below their model's median.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), priced AS (
    SELECT row_id, dealer_id, model_id, revenue / units_sold AS rev_per_unit,
           median(revenue / units_sold) OVER (PARTITION BY model_id) AS median_price
    FROM sales WHERE model_id IS NOT NULL AND revenue > 0 AND units_sold > 0
)
SELECT *, CASE WHEN rev_per_unit > median_price THEN 'high' ELSE 'low' END AS direction
FROM priced
WHERE rev_per_unit > 5 * median_price OR rev_per_unit < median_price / 5
