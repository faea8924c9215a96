-- Nulls, distinct values, blanks, length and range of each feed column.
WITH texts (column_name, cells) AS (
    SELECT 'branch_id', list(branch_id) FROM bronze_sales
    UNION ALL SELECT 'dealer_id', list(dealer_id) FROM bronze_sales
    UNION ALL SELECT 'model_id', list(model_id) FROM bronze_sales
    UNION ALL SELECT 'date_id', list(date_id) FROM bronze_sales
    UNION ALL SELECT 'branch_name', list(branch_name) FROM bronze_sales
    UNION ALL SELECT 'dealer_name', list(dealer_name) FROM bronze_sales
    UNION ALL SELECT 'product_name', list(product_name) FROM bronze_sales
), numbers (column_name, cells) AS (
    SELECT 'revenue', list(revenue) FROM bronze_sales
    UNION ALL SELECT 'units_sold', list(units_sold) FROM bronze_sales
    UNION ALL SELECT 'sale_day', list(sale_day) FROM bronze_sales
    UNION ALL SELECT 'sale_month', list(sale_month) FROM bronze_sales
    UNION ALL SELECT 'sale_year', list(sale_year) FROM bronze_sales
), profiles AS (
    SELECT column_name, len(cells) AS size, list_count(cells) AS filled, list_unique(cells) AS kinds,
           coalesce(len([x FOR x IN cells IF trim(x, ' ') = '']), 0) AS blank_count,
           list_max([length(x) FOR x IN cells])::INT AS max_length
    FROM texts
    UNION ALL BY NAME
    SELECT column_name, len(cells) AS size, list_count(cells) AS filled, list_unique(cells) AS kinds,
           list_min(cells) AS min_value, list_max(cells) AS max_value
    FROM numbers
)
SELECT column_name, coalesce(size, 0) AS row_count, coalesce(size - filled, 0) AS null_count,
       coalesce(kinds, 0)::BIGINT AS distinct_count, blank_count, max_length, min_value, max_value
FROM profiles
