-- The stored star, by ids, after the newest accepted record of each sale is merged into it.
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
), records AS (
    SELECT response_id, record_no, landed_at,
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
), sales AS (
    SELECT *, true AS delivered FROM records
    WHERE branch_id IS NOT NULL AND dealer_id IS NOT NULL
      AND model_id IS NOT NULL AND date_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY landed_at DESC, response_id DESC, record_no DESC) = 1
), new_names AS (
    SELECT dealer_id, [dealer_name] AS new_name FROM sales
    QUALIFY row_number() OVER (
        PARTITION BY dealer_id
        ORDER BY landed_at DESC, response_id DESC, record_no DESC) = 1
), keyed AS (
    -- A new member's key is in no stored row, so here a null key stands for it.
    SELECT * FROM sales
    LEFT JOIN stored_branch USING (branch_id)
    LEFT JOIN stored_dealer USING (dealer_id)
    LEFT JOIN stored_model USING (model_id)
    LEFT JOIN stored_date USING (date_id)
), merged AS (
    SELECT stored_branch.branch_id, stored_dealer.dealer_id,
           stored_model.model_id, stored_date.date_id, stored_dealer.dealer_name,
           if(s.delivered, s.revenue, f.revenue) AS revenue,
           if(s.delivered, s.units_sold, f.units_sold) AS units_sold,
           s.delivered IS NOT NULL AS delivered
    FROM stored_fact f
    LEFT JOIN keyed s USING (dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key)
    LEFT JOIN stored_branch USING (dim_branch_key)
    LEFT JOIN stored_dealer USING (dim_dealer_key)
    LEFT JOIN stored_model USING (dim_model_key)
    LEFT JOIN stored_date USING (dim_date_key)
    UNION ALL
    SELECT branch_id, dealer_id, model_id, date_id, NULL, revenue, units_sold, true
    FROM keyed
    ANTI JOIN stored_fact USING (dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key)
)
SELECT merged.* REPLACE (if(new_name IS NULL, dealer_name, new_name[1]) AS dealer_name)
FROM merged LEFT JOIN new_names USING (dealer_id)
