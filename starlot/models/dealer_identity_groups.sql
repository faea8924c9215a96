-- For each dealer id, the smallest and the number of the ids it reaches through shared names.
WITH RECURSIVE names AS (
    SELECT DISTINCT dealer_id, lower(replace(dealer_name, ' ', '')) AS name
    FROM bronze_sales WHERE trim(dealer_id, ' ') <> '' AND trim(dealer_name, ' ') <> ''
), reached (dealer_id, other_id) AS (
    SELECT dealer_id, dealer_id FROM names
    UNION
    SELECT reached.dealer_id, b.dealer_id
    FROM reached JOIN names a ON a.dealer_id = other_id JOIN names b ON b.name = a.name
)
SELECT dealer_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
