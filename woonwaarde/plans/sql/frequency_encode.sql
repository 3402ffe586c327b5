-- Prefix counts among training (non-test) rows, applied to every training row; unseen or null gives 0.
WITH split AS (
    SELECT *, CAST(('0x' || substr(md5('42' || bag_id), 1, 8)) AS UBIGINT) % 100 < 20 AS is_test
    FROM training_rows
),
freq AS (
    SELECT postcode_4digit, count(*) AS n
    FROM split
    WHERE NOT is_test AND postcode_4digit IS NOT NULL
    GROUP BY postcode_4digit
)
SELECT s.bag_id, s.postcode_4digit, coalesce(f.n, 0)::BIGINT AS postcode_4digit_encoded
FROM split s
LEFT JOIN freq f ON f.postcode_4digit = s.postcode_4digit
