-- Landed valuation records, exact keys, defaults only for absent keys.
SELECT
    NULL::VARCHAR AS woz_object_nummer,
    CASE WHEN json_exists(body, '$.postcode') THEN body ->> '$.postcode' ELSE '' END AS postcode,
    CASE WHEN json_exists(body, '$.huisnummer') THEN TRY_CAST(body ->> '$.huisnummer' AS INTEGER) ELSE 1 END AS huisnummer,
    CASE WHEN json_exists(body, '$.woz_waarde') THEN TRY_CAST(body ->> '$.woz_waarde' AS BIGINT) ELSE 0 END AS woz_waarde,
    CASE WHEN json_exists(body, '$.peildatum') THEN body ->> '$.peildatum' ELSE '' END AS peildatum,
    NULL::VARCHAR AS gebruikscode,
    true AS is_synthetic
FROM api_payloads
WHERE source = 'landed_woz'
  AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
