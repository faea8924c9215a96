-- Each record of a usable response with whether it is accepted, and its typed values if so.
-- DuckDB takes trailing commas, NaN and infinity for valid JSON, so a pattern rules them out.
WITH valid_responses AS (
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
    SELECT response_id, generate_subscripts(records, 1)::INT AS record_no,
           unnest(records) AS body, landed_at
    FROM pages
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
    SELECT response_id, record_no, accepted,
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
)
SELECT * FROM json_records
