-- The rows that break a rule, each once, with a flag per rule.
SELECT DISTINCT row_id, source_system,
       list_bool_or([coalesce(trim(x, ' '), '') = ''
                     FOR x IN [branch_id, dealer_id, model_id, date_id]]) AS missing_id,
       revenue IS NULL OR units_sold IS NULL AS missing_measure,
       coalesce(units_sold = 0, false) AS zero_units,
       CASE WHEN sale_year BETWEEN 1900 AND 9999
            THEN try(make_date(sale_year, sale_month, sale_day)) END IS NULL AS bad_date
FROM bronze_sales
WHERE missing_id OR missing_measure OR zero_units OR bad_date
