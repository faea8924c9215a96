-- How the cleaned feed and the fact compare, sale by sale, totalled per date id.
WITH sales AS (
    SELECT * FROM bronze_sales
    WHERE branch_id IS NOT NULL AND dealer_id IS NOT NULL
      AND model_id IS NOT NULL AND date_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, dealer_id, model_id, date_id
        ORDER BY modified_at DESC, row_id DESC) = 1
), facts AS (
    SELECT branch_id, dealer_id, model_id, date_id,
           count(*) AS n, sum(revenue) AS revenue, max(units_sold) AS units_sold
    FROM stored_fact
    JOIN stored_branch USING (dim_branch_key)
    JOIN stored_dealer USING (dim_dealer_key)
    JOIN stored_model USING (dim_model_key)
    JOIN stored_date USING (dim_date_key)
    WHERE branch_id IS NOT NULL AND dealer_id IS NOT NULL
      AND model_id IS NOT NULL AND date_id IS NOT NULL
    GROUP BY ALL
)
SELECT date_id,
       CASE WHEN n IS NULL THEN 'feed_only'
            WHEN row_id IS NULL THEN 'fact_only'
            WHEN n > 1 THEN 'repeated'
            WHEN s.revenue IS NOT DISTINCT FROM f.revenue
             AND s.units_sold IS NOT DISTINCT FROM f.units_sold THEN 'equal'
            ELSE 'different' END AS verdict,
       count(*) AS grain_count,
       coalesce(sum(s.revenue), 0)::BIGINT AS feed_revenue,
       coalesce(sum(f.revenue), 0)::BIGINT AS fact_revenue
FROM sales s FULL JOIN facts f USING (branch_id, dealer_id, model_id, date_id)
GROUP BY 1, 2
