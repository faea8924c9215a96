-- The flattened star, once for each export format.
SELECT unnest(['orc', 'csv']) AS export_format, branch_id, dealer_id, model_id, date_id,
       branch_name, dealer_name, model_category, revenue, units_sold, rev_per_unit
FROM stored_fact
LEFT JOIN stored_branch USING (dim_branch_key)
LEFT JOIN stored_dealer USING (dim_dealer_key)
LEFT JOIN stored_model USING (dim_model_key)
LEFT JOIN stored_date USING (dim_date_key)
