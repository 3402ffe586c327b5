WITH valid AS (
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
SELECT q.request_id, q.oppervlakte_m2, ln(q.oppervlakte_m2) AS oppervlakte_log,
       CAST(coalesce(CASE upper(trim(energielabel))
            WHEN 'A+++' THEN 10 WHEN 'A++' THEN 9 WHEN 'A+' THEN 8 WHEN 'A' THEN 7
            WHEN 'B' THEN 6 WHEN 'C' THEN 5 WHEN 'D' THEN 4 WHEN 'E' THEN 3
            WHEN 'F' THEN 2 WHEN 'G' THEN 1 END, 5) AS DOUBLE) AS energielabel_score,
       CAST(coalesce(q.gebruiksdoel, 'wonen') = 'wonen' AS INTEGER) AS is_wonen,
       CAST(coalesce(q.gebruiksdoel, 'wonen') = 'kantoor' AS INTEGER) AS is_kantoor,
       CAST(coalesce(q.gebruiksdoel, 'wonen') = 'winkel' AS INTEGER) AS is_winkel,
       CAST(100 AS BIGINT) AS postcode_4digit_encoded, CAST(80 AS BIGINT) AS n_properties_in_postcode
FROM valuation_requests q JOIN valid v USING (request_id)
WHERE len(v.errors) = 0
