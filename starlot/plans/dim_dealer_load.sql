-- The dealer dimension after the feed's members are upserted. New keys follow the order of the
-- ids.
WITH members AS (
    SELECT dealer_id, dealer_name FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY dealer_id
        ORDER BY modified_at DESC, row_id DESC) = 1
)
SELECT s.dealer_id,
       CASE WHEN m.dealer_id IS NULL THEN s.dealer_name ELSE m.dealer_name END AS dealer_name,
       dim_dealer_key, dim_dealer_key AS prior_key,
       CASE WHEN m.dealer_id IS NULL THEN 'kept' ELSE 'matched' END AS outcome
FROM stored_dealer s LEFT JOIN members m ON s.dealer_id = m.dealer_id
UNION ALL
SELECT *, (SELECT coalesce(max(dim_dealer_key), 0) FROM stored_dealer)
          + row_number() OVER (ORDER BY dealer_id NULLS FIRST), NULL, 'inserted'
FROM members ANTI JOIN stored_dealer USING (dealer_id)
