-- Rows inserted, matched and kept in each gold table by loading the rows past the marks.
WITH marks AS (
    SELECT source_system, max(high_mark) AS mark
    FROM extract_runs WHERE run_status = 'succeeded' GROUP BY ALL
), sales AS (
    SELECT * FROM bronze_sales LEFT JOIN marks USING (source_system)
    WHERE mark IS NULL OR modified_at > mark
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), keyed AS (
    -- A new member's key is in no stored row, so here a null key stands for it.
    SELECT * FROM sales
    LEFT JOIN stored_branch USING (branch_id)
    LEFT JOIN stored_dealer USING (dealer_id)
    LEFT JOIN stored_model USING (model_id)
    LEFT JOIN stored_date USING (date_id)
), offered (table_name, id) AS (
    SELECT DISTINCT 'dim_branch', branch_id FROM sales WHERE branch_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'dim_dealer', dealer_id FROM sales WHERE dealer_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'dim_model', model_id FROM sales WHERE model_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'dim_date', date_id FROM sales WHERE date_id IS NOT NULL
    UNION ALL
    SELECT 'fact_sales',
           dim_branch_key || ' ' || dim_dealer_key || ' ' || dim_model_key || ' ' || dim_date_key
    FROM keyed
), held (table_name, id) AS (
    SELECT 'dim_branch', branch_id FROM stored_branch
    UNION ALL SELECT 'dim_dealer', dealer_id FROM stored_dealer
    UNION ALL SELECT 'dim_model', model_id FROM stored_model
    UNION ALL SELECT 'dim_date', date_id FROM stored_date
    UNION ALL
    SELECT 'fact_sales',
           dim_branch_key || ' ' || dim_dealer_key || ' ' || dim_model_key || ' ' || dim_date_key
    FROM stored_fact
), outcomes (table_name, outcome) AS (
    SELECT table_name, 'inserted' FROM offered ANTI JOIN held USING (table_name, id)
    UNION ALL SELECT table_name, 'matched' FROM held SEMI JOIN offered USING (table_name, id)
    UNION ALL SELECT table_name, 'kept' FROM held ANTI JOIN offered USING (table_name, id)
)
SELECT table_name,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'matched') AS matched,
       count(*) FILTER (outcome = 'kept') AS kept,
       0 AS runs_behind
FROM unnest(['dim_branch', 'dim_dealer', 'dim_model', 'dim_date', 'fact_sales']) AS t(table_name)
LEFT JOIN outcomes USING (table_name)
GROUP BY table_name
