-- Landed address records of every batch by exact key; absent keys give null.
SELECT
    request_key AS batch,
    body ->> '$.adresseerbaarObjectIdentificatie' AS adresseerbaarObjectIdentificatie,
    body ->> '$.openbareruimtenaam' AS openbareruimtenaam,
    TRY_CAST(body ->> '$.huisnummer' AS INTEGER) AS huisnummer,
    body ->> '$.postcode' AS postcode,
    body ->> '$.woonplaatsnaam' AS woonplaatsnaam,
    body ->> '$.gemeente' AS gemeente,
    TRY_CAST(body ->> '$.oppervlakte' AS DOUBLE) AS oppervlakte,
    CAST(json_extract(body, '$.gebruiksdoelen') AS VARCHAR[]) AS gebruiksdoelen,
    body ->> '$.status' AS status,
    TRY_CAST(body ->> '$.bouwjaar' AS INTEGER) AS bouwjaar
FROM api_payloads
WHERE source = 'landed_bag'
  AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
