-- Landed energy-label records, exact keys, defaults only for absent keys.
SELECT
    CASE WHEN json_exists(body, '$.postcode') THEN body ->> '$.postcode' ELSE '' END AS postcode,
    CASE WHEN json_exists(body, '$.huisnummer') THEN TRY_CAST(body ->> '$.huisnummer' AS INTEGER) ELSE 1 END AS huisnummer,
    CASE WHEN json_exists(body, '$.energielabel') THEN body ->> '$.energielabel' ELSE '' END AS energielabel,
    CASE WHEN json_exists(body, '$.energieindex') THEN TRY_CAST(body ->> '$.energieindex' AS DOUBLE) ELSE 1.0 END AS energieindex,
    NULL::VARCHAR AS registratiedatum,
    CASE WHEN json_exists(body, '$.gebouwtype') THEN body ->> '$.gebouwtype' ELSE '' END AS gebouwtype,
    true AS is_synthetic
FROM api_payloads
WHERE source = 'landed_ep'
  AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
