-- Each branch's yearly units by quarter, under its newest name.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), branch_names AS (
    SELECT branch_id, branch_name FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id
        ORDER BY modified_at DESC, row_id DESC) = 1
)
SELECT branch_id, sale_year, n.branch_name,
       coalesce(sum(units_sold) FILTER (sale_month BETWEEN 1 AND 3), 0)::BIGINT AS q1_units,
       coalesce(sum(units_sold) FILTER (sale_month BETWEEN 4 AND 6), 0)::BIGINT AS q2_units,
       coalesce(sum(units_sold) FILTER (sale_month BETWEEN 7 AND 9), 0)::BIGINT AS q3_units,
       coalesce(sum(units_sold) FILTER (sale_month BETWEEN 10 AND 12), 0)::BIGINT AS q4_units,
       coalesce(sum(units_sold) FILTER (coalesce(sale_month, 0) NOT BETWEEN 1 AND 12),
                0)::BIGINT AS undated_units
FROM sales JOIN branch_names n USING (branch_id)
GROUP BY ALL
