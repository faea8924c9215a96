-- The well-formed CSV records, with their columns found by name.
WITH split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-3], '""', '"') ELSE x[:-2] END, '')
        FOR x IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),')] END AS f
    FROM csv_lines
), csv_bodies AS (
    SELECT *, first_value([lower(x) FOR x IN f]) OVER file_order AS header
    FROM split_lines
    WINDOW file_order AS (PARTITION BY file_name ORDER BY line_no, line_id)
    QUALIFY row_number() OVER file_order > 1
), named AS (
    SELECT line_id, file_name,
           f[list_position(header, 'branch_id')] AS branch_id,
           f[list_position(header, 'dealer_id')] AS dealer_id,
           f[list_position(header, 'model_id')] AS model_id,
           f[list_position(header, 'revenue')] AS revenue,
           f[list_position(header, 'units_sold')] AS units_sold,
           f[list_position(header, 'date_id')] AS date_id,
           f[list_position(header, 'day')] AS sale_day,
           f[list_position(header, 'month')] AS sale_month,
           f[list_position(header, 'year')] AS sale_year,
           f[list_position(header, 'branchname')] AS branch_name,
           f[list_position(header, 'dealername')] AS dealer_name,
           f[list_position(header, 'product_name')] AS product_name
    FROM csv_bodies
    WHERE list_has_all(header, ['branch_id', 'dealer_id', 'model_id', 'date_id'])
      AND len(f) = len(header)
)
SELECT * REPLACE (
    try_cast(revenue AS BIGINT) AS revenue,
    try_cast(units_sold AS INT) AS units_sold,
    try_cast(sale_day AS INT) AS sale_day,
    try_cast(sale_month AS INT) AS sale_month,
    try_cast(sale_year AS INT) AS sale_year)
FROM named
WHERE list_bool_and([x IS NULL OR regexp_full_match(x, '[+-]?[0-9]+')
                 AND try_cast(x AS BIGINT) IS NOT NULL FOR x IN [revenue]])
  AND list_bool_and([x IS NULL OR regexp_full_match(x, '[+-]?[0-9]+')
                     AND try_cast(x AS INT) IS NOT NULL
                     FOR x IN [units_sold, sale_day, sale_month, sale_year]])
