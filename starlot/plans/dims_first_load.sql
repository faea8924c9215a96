-- The members of four new dimensions, keyed from 1 in the order of their ids.
WITH named (dim_name, member_id, member_label, modified_at, row_id) AS (
    SELECT 'branch', branch_id, branch_name, modified_at, row_id FROM bronze_sales
    UNION ALL SELECT 'dealer', dealer_id, dealer_name, modified_at, row_id FROM bronze_sales
    UNION ALL SELECT 'model', model_id, split_part(model_id, '-', 1), modified_at, row_id
              FROM bronze_sales
    UNION ALL SELECT 'date', date_id, NULL, modified_at, row_id FROM bronze_sales
), members AS (
    SELECT dim_name, member_id, member_label FROM named
    QUALIFY row_number() OVER (
        PARTITION BY dim_name, member_id
        ORDER BY modified_at DESC, row_id DESC) = 1
)
SELECT *, row_number() OVER (PARTITION BY dim_name ORDER BY member_id NULLS FIRST) AS member_key
FROM members
