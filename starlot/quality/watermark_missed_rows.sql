-- Rows at or below the greatest time of change that their source had landed on earlier days.
WITH faced AS (
    SELECT row_id, source_system, modified_at,
           max(modified_at) OVER (
               PARTITION BY source_system ORDER BY landed_at::DATE
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS faced_mark,
           row_number() OVER (
               PARTITION BY branch_id, dealer_id, model_id, date_id
               ORDER BY modified_at DESC, row_id DESC) = 1 AS is_newest
    FROM (SELECT DISTINCT * FROM bronze_sales)
)
SELECT row_id, source_system, faced_mark,
       (epoch_us(faced_mark) - epoch_us(modified_at)) // 1000000 AS seconds_behind, is_newest
FROM faced
WHERE modified_at <= faced_mark
