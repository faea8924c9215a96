-- Each row compared with the newest version of its sale that had arrived before it.
WITH delivered AS (
    SELECT DISTINCT * FROM bronze_sales
), arrivals AS (
    SELECT *, max({'at': modified_at, 'id': row_id}) OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id ORDER BY landed_at, row_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM delivered
)
SELECT a.row_id,
       CASE WHEN h.row_id IS NULL THEN 'new'
            WHEN (a.modified_at, a.row_id) < (h.modified_at, h.row_id) THEN 'stale'
            WHEN a.revenue IS NOT DISTINCT FROM h.revenue
             AND a.units_sold IS NOT DISTINCT FROM h.units_sold
             AND a.sale_day IS NOT DISTINCT FROM h.sale_day
             AND a.sale_month IS NOT DISTINCT FROM h.sale_month
             AND a.sale_year IS NOT DISTINCT FROM h.sale_year
             AND a.branch_name IS NOT DISTINCT FROM h.branch_name
             AND a.dealer_name IS NOT DISTINCT FROM h.dealer_name
             AND a.product_name IS NOT DISTINCT FROM h.product_name THEN 'unchanged'
            ELSE 'updated' END AS change_kind,
       h.row_id AS held_row_id
FROM arrivals a LEFT JOIN delivered h ON h.row_id = a.held.id
