-- Addresses of successful address pages, with details from the newest
-- successful unit-details payload of the same address id.
WITH addresses AS (
    SELECT unnest(json_extract(body, '$._embedded.adressen[*]')) AS a
    FROM api_payloads
    WHERE source = 'bag_adressen_page' AND http_status = 200
),
latest AS (
    SELECT request_key AS bag_id,
           arg_max(body, (fetched_at, payload_id)) AS body
    FROM api_payloads
    WHERE source = 'bag_verblijfsobject' AND http_status = 200
    GROUP BY request_key
),
units AS (
    SELECT bag_id,
           CASE WHEN json_valid(body) THEN json_extract(body, '$._embedded.verblijfsobjecten[0]') END AS u
    FROM latest
    WHERE bag_id <> ''
)
SELECT
    a ->> '$.adresseerbaarObjectIdentificatie' AS bag_id,
    a ->> '$.openbareruimtenaam' AS straatnaam,
    TRY_CAST(a ->> '$.huisnummer' AS INTEGER) AS huisnummer,
    a ->> '$.postcode' AS postcode,
    a ->> '$.woonplaatsnaam' AS stad,
    a ->> '$.gemeente' AS gemeente,
    TRY_CAST(u ->> '$.oppervlakte' AS DOUBLE) AS oppervlakte,
    CASE WHEN u IS NULL THEN NULL
         WHEN json_exists(u, '$.gebruiksdoelen') THEN CAST(json_extract(u, '$.gebruiksdoelen') AS VARCHAR[])
         ELSE []::VARCHAR[] END AS gebruiksdoelen,
    u ->> '$.status.omschrijving' AS status,
    TRY_CAST(u ->> '$.oorspronkelijkBouwjaar' AS INTEGER) AS bouwjaar
FROM addresses
LEFT JOIN units ON units.bag_id = a ->> '$.adresseerbaarObjectIdentificatie'
