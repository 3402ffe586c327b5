-- Label rows from energy-label responses: 200 with a JSON object body, or 404.
SELECT
    upper(replace(split_part(request_key, '|', 1), ' ', '')) AS postcode,
    TRY_CAST(split_part(request_key, '|', 2) AS INTEGER) AS huisnummer,
    CASE WHEN http_status = 200 THEN body ->> '$.Energieklasse' END AS energielabel,
    CASE WHEN http_status = 200 THEN TRY_CAST(body ->> '$.Energieindex' AS DOUBLE) END AS energieindex,
    CASE WHEN http_status = 200 THEN body ->> '$.Peilmaand' END AS registratiedatum,
    CASE WHEN http_status = 200 THEN body ->> '$.Gebouwtype' END AS gebouwtype,
    http_status
FROM api_payloads
WHERE source = 'ep_online'
  AND (http_status = 404
       OR (http_status = 200
           AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END))
