-- The most recently changed row of each sale among four origins.
-- DuckDB takes trailing commas, NaN and infinity for valid JSON, so a pattern rules them out.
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
), valid_lines AS (
    SELECT *, CASE WHEN json_valid(raw_line) AND NOT regexp_matches(
        regexp_replace(raw_line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[]}]|nan|inf')
        THEN raw_line END AS body
    FROM json_lines
), valid_responses AS (
    SELECT *, CASE WHEN json_valid(raw_body) AND NOT regexp_matches(
        regexp_replace(raw_body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[]}]|nan|inf')
        THEN raw_body END AS body
    FROM api_responses WHERE http_status = 200
), pages AS (
    SELECT response_id, landed_at, json_extract(
        json_extract(body, '$.*')[-list_position(list_reverse(json_keys(body)), 'records')],
        '$[*]') AS records
    FROM valid_responses
), documents AS (
    SELECT 'api' AS origin, response_id, generate_subscripts(records, 1)::INT AS record_no,
           unnest(records) AS body, landed_at
    FROM pages
    UNION ALL
    SELECT 'json', line_id, 0, body, landed_at FROM valid_lines
), objects AS (
    SELECT *, CASE WHEN json_type(body) = 'OBJECT' THEN map_from_entries([
        (k, sent[-list_position(list_reverse(names), k)]) FOR k IN list_distinct(names)]) END AS m
    FROM (SELECT *, json_keys(body) AS names, json_extract(body, '$.*') AS sent FROM documents)
), json_verdicts AS (
    SELECT *, m IS NOT NULL
        AND list_bool_and([coalesce(json_type(m[k]), 'NULL') IN ('NULL', 'VARCHAR') FOR k IN [
            'Branch_ID', 'Dealer_ID', 'Model_ID', 'Date_ID',
            'BranchName', 'DealerName', 'Product_Name']])
        AND list_bool_and([
            coalesce(json_type(m[k]), 'NULL') = 'NULL' OR json_type(m[k]) IN ('BIGINT', 'UBIGINT')
            AND CASE WHEN k = 'Revenue' THEN try_cast(m[k] AS BIGINT)
                     ELSE try_cast(m[k] AS INT) END IS NOT NULL
            FOR k IN ['Revenue', 'Units_Sold', 'Day', 'Month', 'Year']]) AS accepted
    FROM objects
), json_records AS (
    SELECT origin, response_id, record_no, landed_at, accepted,
           v['Branch_ID'] ->> '$' AS branch_id,
           v['Dealer_ID'] ->> '$' AS dealer_id,
           v['Model_ID'] ->> '$' AS model_id,
           try_cast(v['Revenue'] ->> '$' AS BIGINT) AS revenue,
           try_cast(v['Units_Sold'] ->> '$' AS INT) AS units_sold,
           v['Date_ID'] ->> '$' AS date_id,
           try_cast(v['Day'] ->> '$' AS INT) AS sale_day,
           try_cast(v['Month'] ->> '$' AS INT) AS sale_month,
           try_cast(v['Year'] ->> '$' AS INT) AS sale_year,
           v['BranchName'] ->> '$' AS branch_name,
           v['DealerName'] ->> '$' AS dealer_name,
           v['Product_Name'] ->> '$' AS product_name
    FROM (SELECT *, CASE WHEN accepted THEN m END AS v FROM json_verdicts)
), candidates AS (
    SELECT *, 'bronze' AS origin, modified_at AS changed_at, [row_id] AS place FROM bronze_sales
    UNION ALL BY NAME
    SELECT *, 'csv' AS origin, landed_at AS changed_at, [line_id] AS place
    FROM csv_records WHERE verdict = 'accepted'
    UNION ALL BY NAME
    SELECT *, landed_at AS changed_at, [response_id, record_no] AS place
    FROM json_records WHERE accepted
)
SELECT branch_id, dealer_id, model_id, revenue, units_sold, date_id,
       sale_day, sale_month, sale_year, branch_name, dealer_name, product_name, origin, changed_at,
       count(DISTINCT origin) OVER (
           PARTITION BY branch_id, dealer_id, model_id, date_id)::INT AS origin_count
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY branch_id, dealer_id, model_id, date_id
    ORDER BY changed_at DESC, list_position(['bronze', 'api', 'json', 'csv'], origin),
             place DESC) = 1
