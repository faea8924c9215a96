-- The typed date with the most votes for each date id.
WITH tallies AS (
    SELECT date_id,
           CASE WHEN sale_year BETWEEN 1900 AND 9999
                THEN try(make_date(sale_year, sale_month, sale_day)) END AS typed,
           count(DISTINCT row_id) AS n
    FROM bronze_sales WHERE date_id IS NOT NULL GROUP BY ALL
)
SELECT date_id,
       first(typed ORDER BY n DESC, typed) FILTER (typed IS NOT NULL) AS calendar_date,
       quarter(calendar_date)::INT AS calendar_quarter, isodow(calendar_date)::INT AS iso_weekday,
       coalesce(max(n) FILTER (typed IS NOT NULL), 0) AS votes, count(typed) AS dates_seen,
       coalesce(sum(n) FILTER (typed IS NULL), 0)::BIGINT AS invalid_rows
FROM tallies
GROUP BY date_id
