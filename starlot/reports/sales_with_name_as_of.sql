-- Each sale with its dealer's name at the end of the day of sale, and now.
WITH sales AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), moments AS (
    SELECT dealer_id, dealer_name, modified_at FROM bronze_sales
    WHERE dealer_id IS NOT NULL AND dealer_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dealer_id, modified_at
        ORDER BY row_id DESC) = 1
), dealer_names AS (
    SELECT dealer_id, dealer_name FROM moments
    QUALIFY row_number() OVER (
        PARTITION BY dealer_id
        ORDER BY modified_at DESC) = 1
), dated AS (
    SELECT row_id, dealer_id,
           CASE WHEN sale_year BETWEEN 1900 AND 9999
                THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM sales
)
SELECT s.*, m.dealer_name AS name_at_sale, n.dealer_name AS name_now
FROM dated s
ASOF LEFT JOIN moments m
  ON s.dealer_id = m.dealer_id AND s.sale_date + INTERVAL 1 DAY > m.modified_at
LEFT JOIN dealer_names n ON s.dealer_id = n.dealer_id
