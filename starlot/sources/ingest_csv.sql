-- Each CSV line after a header, with its verdict and its typed values if accepted.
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
), csv_verdicts AS (
    SELECT *, CASE
        WHEN header IS DISTINCT FROM [
            'branch_id', 'dealer_id', 'model_id', 'revenue', 'units_sold', 'date_id',
            'day', 'month', 'year', 'branchname', 'dealername', 'product_name'] THEN 'bad_header'
        WHEN len(f) = 12
            AND list_bool_and([x IS NULL OR regexp_full_match(x, '[+-]?[0-9]+')
                           AND try_cast(x AS BIGINT) IS NOT NULL FOR x IN [f[4]]])
            AND list_bool_and([x IS NULL OR regexp_full_match(x, '[+-]?[0-9]+')
                               AND try_cast(x AS INT) IS NOT NULL
                               FOR x IN [f[5], f[7], f[8], f[9]]]) THEN 'accepted'
        ELSE 'malformed' END AS verdict
    FROM csv_bodies
), csv_records AS (
    SELECT line_id, file_name, landed_at, verdict,
           v[1] AS branch_id,
           v[2] AS dealer_id,
           v[3] AS model_id,
           try_cast(v[4] AS BIGINT) AS revenue,
           try_cast(v[5] AS INT) AS units_sold,
           v[6] AS date_id,
           try_cast(v[7] AS INT) AS sale_day,
           try_cast(v[8] AS INT) AS sale_month,
           try_cast(v[9] AS INT) AS sale_year,
           v[10] AS branch_name,
           v[11] AS dealer_name,
           v[12] AS product_name
    FROM (SELECT *, CASE WHEN verdict = 'accepted' THEN f END AS v FROM csv_verdicts)
)
SELECT * EXCLUDE (landed_at) FROM csv_records
