-- Each dealer's runs of equal names in order of time.
WITH moments AS (
    SELECT dealer_id, dealer_name, modified_at FROM bronze_sales
    WHERE dealer_id IS NOT NULL AND dealer_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dealer_id, modified_at
        ORDER BY row_id DESC) = 1
), renamings AS (
    SELECT * FROM moments
    QUALIFY dealer_name IS DISTINCT FROM
            lag(dealer_name) OVER (PARTITION BY dealer_id ORDER BY modified_at)
)
SELECT dealer_id, row_number() OVER timeline::INT AS version_no, dealer_name,
       modified_at AS valid_from, lead(modified_at) OVER timeline AS valid_to
FROM renamings
WINDOW timeline AS (PARTITION BY dealer_id ORDER BY modified_at)
