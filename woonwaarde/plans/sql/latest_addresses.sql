WITH s AS (
SELECT bag_id, straatnaam, huisnummer,
       upper(replace(postcode, ' ', '')) AS postcode,
       substr(upper(replace(postcode, ' ', '')), 1, 4) AS postcode_4digit,
       stad, gemeente,
       CASE WHEN oppervlakte BETWEEN 15 AND 500 THEN oppervlakte END AS oppervlakte_m2,
       CASE WHEN list_contains(gebruiksdoelen, 'woonfunctie') THEN 'wonen'
            WHEN list_contains(gebruiksdoelen, 'kantoorfunctie') THEN 'kantoor'
            WHEN list_contains(gebruiksdoelen, 'winkelfunctie') THEN 'winkel'
            WHEN list_contains(gebruiksdoelen, 'industriefunctie') THEN 'industrie'
            ELSE 'overig' END AS gebruiksdoel,
       CASE WHEN bouwjaar BETWEEN 1600 AND 2024 THEN bouwjaar END AS bouwjaar,
       CAST(CASE WHEN bouwjaar BETWEEN 1600 AND 2024 THEN 2024 - bouwjaar END AS INTEGER) AS leeftijd_jaar,
       status, loaded_at
FROM bag_adressen
WHERE bag_id IS NOT NULL AND postcode IS NOT NULL
)
SELECT bag_id, straatnaam, huisnummer, postcode, postcode_4digit, stad, gemeente, oppervlakte_m2, gebruiksdoel, bouwjaar, leeftijd_jaar, status, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY bag_id ORDER BY loaded_at DESC NULLS LAST, straatnaam DESC NULLS LAST, huisnummer DESC NULLS LAST, postcode DESC NULLS LAST, postcode_4digit DESC NULLS LAST, stad DESC NULLS LAST, gemeente DESC NULLS LAST, oppervlakte_m2 DESC NULLS LAST, gebruiksdoel DESC NULLS LAST, bouwjaar DESC NULLS LAST, leeftijd_jaar DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM s
) t
WHERE rn = 1
