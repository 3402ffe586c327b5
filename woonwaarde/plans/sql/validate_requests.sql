WITH v AS (
SELECT request_id,
       list_filter([
         CASE WHEN postcode IS NULL THEN 'postcode' END,
         CASE WHEN huisnummer IS NULL OR NOT (huisnummer BETWEEN 1 AND 9999) THEN 'huisnummer' END,
         CASE WHEN oppervlakte_m2 IS NULL OR NOT (oppervlakte_m2 > 10 AND oppervlakte_m2 < 600) THEN 'oppervlakte_m2' END,
         CASE WHEN bouwjaar IS NOT NULL AND NOT (bouwjaar BETWEEN 1600 AND 2024) THEN 'bouwjaar' END
       ], lambda x: x IS NOT NULL) AS errors,
       coalesce(gebruiksdoel, 'wonen') AS gebruiksdoel
FROM valuation_requests
)
SELECT request_id, len(errors) = 0 AS is_valid, errors, gebruiksdoel FROM v
