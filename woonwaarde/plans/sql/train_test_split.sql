-- Test membership by key hash: first 8 hex digits of md5('42' || bag_id) mod 100 below 20.
WITH scan AS (
    SELECT * FROM training_rows
)
SELECT bag_id,
       CAST(('0x' || substr(md5('42' || bag_id), 1, 8)) AS UBIGINT) % 100 < 20 AS is_test
FROM scan
