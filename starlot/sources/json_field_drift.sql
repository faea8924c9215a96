-- Each top-level field name and kind of value, with its lines and landing times.
-- DuckDB takes trailing commas, NaN and infinity for valid JSON, so a pattern rules them out.
WITH valid_lines AS (
    SELECT *, CASE WHEN json_valid(raw_line) AND NOT regexp_matches(
        regexp_replace(raw_line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[]}]|nan|inf')
        THEN raw_line END AS body
    FROM json_lines
), entries AS (
    SELECT line_id, landed_at, generate_subscripts(json_keys(body), 1) AS place,
           unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind
    FROM valid_lines WHERE json_type(body) = 'OBJECT'
), fields AS (
    SELECT line_id, landed_at, field_name, arg_max(kind, place) AS kind FROM entries GROUP BY ALL
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS value_kind,
       count(*) AS line_count, min(landed_at) AS first_seen, max(landed_at) AS last_seen,
       field_name IN ('Branch_ID', 'Dealer_ID', 'Model_ID', 'Revenue', 'Units_Sold', 'Date_ID',
                      'Day', 'Month', 'Year', 'BranchName', 'DealerName', 'Product_Name'
                     ) AS in_schema
FROM fields
GROUP BY ALL
