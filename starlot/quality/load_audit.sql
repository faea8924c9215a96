-- What a load of each day's landed rows reads, inserts, updates and ignores.
WITH offers AS (
    SELECT branch_id, dealer_id, model_id, date_id, landed_at::DATE AS load_date,
           count(*) AS n, max({'at': modified_at, 'id': row_id}) AS offered
    FROM bronze_sales GROUP BY ALL
), compared AS (
    SELECT *, max(offered) OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id ORDER BY load_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM offers
), loads AS (
    SELECT load_date, sum(n)::BIGINT AS rows_read, count(*) FILTER (held IS NULL) AS inserted,
           count(*) FILTER (offered > held) AS updated, count(*) FILTER (offered <= held) AS ignored
    FROM compared GROUP BY ALL
)
SELECT *, sum(inserted) OVER (ORDER BY load_date)::BIGINT AS total_grains FROM loads
