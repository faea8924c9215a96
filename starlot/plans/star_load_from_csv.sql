-- The fact rows, by ids, that the accepted CSV records update or add.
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
), sales AS (
    SELECT *, line_id AS row_id FROM csv_records
    WHERE branch_id IS NOT NULL AND dealer_id IS NOT NULL
      AND model_id IS NOT NULL AND date_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY landed_at DESC, line_id DESC) = 1
), dealer_names AS (
    SELECT dealer_id, dealer_name FROM sales
    QUALIFY row_number() OVER (
        PARTITION BY dealer_id
        ORDER BY landed_at DESC, line_id DESC) = 1
), keyed AS (
    -- A new member's key is in no stored row, so here a null key stands for it.
    SELECT * FROM sales
    LEFT JOIN stored_branch USING (branch_id)
    LEFT JOIN stored_dealer USING (dealer_id)
    LEFT JOIN stored_model USING (model_id)
    LEFT JOIN stored_date USING (date_id)
), merged AS (
    SELECT stored_branch.branch_id, stored_dealer.dealer_id,
           stored_model.model_id, stored_date.date_id,
           CASE WHEN s.row_id IS NULL THEN f.revenue ELSE s.revenue END AS revenue,
           CASE WHEN s.row_id IS NULL THEN f.units_sold ELSE s.units_sold END AS units_sold,
           CASE WHEN s.row_id IS NULL THEN 'kept' ELSE 'matched' END AS outcome
    FROM stored_fact f
    LEFT JOIN keyed s USING (dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key)
    LEFT JOIN stored_branch USING (dim_branch_key)
    LEFT JOIN stored_dealer USING (dim_dealer_key)
    LEFT JOIN stored_model USING (dim_model_key)
    LEFT JOIN stored_date USING (dim_date_key)
    UNION ALL
    SELECT branch_id, dealer_id, model_id, date_id, revenue, units_sold, 'inserted'
    FROM keyed
    ANTI JOIN stored_fact USING (dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key)
)
SELECT branch_id, dealer_id, model_id, date_id, dealer_name, revenue, units_sold, outcome
FROM merged JOIN dealer_names USING (dealer_id)
WHERE outcome <> 'kept'
