-- Sales, reach and average price per dealer and category of the stored star.
SELECT dealer_id, model_category, count(*) AS fact_rows,
       count(DISTINCT branch_id) AS branch_count, count(DISTINCT date_id) AS day_count,
       coalesce(sum(units_sold), 0)::BIGINT AS total_units,
       coalesce(sum(revenue), 0)::BIGINT AS total_revenue,
       sum(revenue) FILTER (units_sold IS NOT NULL)
       / nullif(sum(units_sold) FILTER (revenue IS NOT NULL), 0) AS average_price
FROM stored_fact
LEFT JOIN stored_branch USING (dim_branch_key)
LEFT JOIN stored_dealer USING (dim_dealer_key)
LEFT JOIN stored_model USING (dim_model_key)
LEFT JOIN stored_date USING (dim_date_key)
GROUP BY ALL
