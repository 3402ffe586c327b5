WITH latest_addresses AS (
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
),
latest_valuations AS (
WITH s AS (
SELECT woz_object_nummer,
       upper(replace(postcode, ' ', '')) AS postcode,
       substr(upper(replace(postcode, ' ', '')), 1, 4) AS postcode_4digit,
       huisnummer, woz_waarde, peildatum,
       CASE WHEN gebruikscode = '1000' THEN 'wonen'
            WHEN gebruikscode = '2000' THEN 'bedrijf'
            WHEN gebruikscode = '3000' THEN 'overig'
            WHEN gebruikscode IS NULL THEN 'onbekend'
            ELSE gebruikscode END AS gebruikscategorie,
       ln(CAST(woz_waarde AS DOUBLE)) AS woz_waarde_log,
       is_synthetic, loaded_at
FROM woz_waarden
WHERE woz_waarde BETWEEN 50000 AND 10000000 AND postcode IS NOT NULL
)
SELECT woz_object_nummer, postcode, postcode_4digit, huisnummer, woz_waarde, peildatum, gebruikscategorie, woz_waarde_log, is_synthetic, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY postcode, huisnummer ORDER BY peildatum DESC NULLS LAST, loaded_at DESC NULLS LAST, woz_object_nummer DESC NULLS LAST, postcode_4digit DESC NULLS LAST, woz_waarde DESC NULLS LAST, gebruikscategorie DESC NULLS LAST, woz_waarde_log DESC NULLS LAST, is_synthetic DESC NULLS LAST) AS rn
  FROM s
) t
WHERE rn = 1
),
latest_energy_labels AS (
WITH s AS (
SELECT upper(replace(postcode, ' ', '')) AS postcode,
       substr(upper(replace(postcode, ' ', '')), 1, 4) AS postcode_4digit,
       huisnummer,
       upper(trim(energielabel)) AS energielabel,
       CAST(CASE upper(trim(energielabel))
            WHEN 'A+++' THEN 10 WHEN 'A++' THEN 9 WHEN 'A+' THEN 8 WHEN 'A' THEN 7
            WHEN 'B' THEN 6 WHEN 'C' THEN 5 WHEN 'D' THEN 4 WHEN 'E' THEN 3
            WHEN 'F' THEN 2 WHEN 'G' THEN 1 END AS INTEGER) AS energielabel_score,
       energieindex, registratiedatum, gebouwtype, is_synthetic, loaded_at
FROM ep_online_labels
WHERE energielabel IS NOT NULL AND postcode IS NOT NULL
)
SELECT postcode, postcode_4digit, huisnummer, energielabel, energielabel_score, energieindex, registratiedatum, gebouwtype, is_synthetic, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY postcode, huisnummer ORDER BY registratiedatum DESC NULLS LAST, loaded_at DESC NULLS LAST, postcode_4digit DESC NULLS LAST, energielabel DESC NULLS LAST, energielabel_score DESC NULLS LAST, energieindex DESC NULLS LAST, gebouwtype DESC NULLS LAST, is_synthetic DESC NULLS LAST) AS rn
  FROM s
) t
WHERE rn = 1
),
latest_districts AS (
WITH s AS (
SELECT trim(wijk_code) AS wijk_code, trim(wijk_naam) AS wijk_naam, trim(gemeente) AS gemeente,
       CASE WHEN NOT isnan(gemiddelde_woningwaarde) AND gemiddelde_woningwaarde BETWEEN 50000 AND 5000000 THEN gemiddelde_woningwaarde END AS gemiddelde_woningwaarde,
       CASE WHEN NOT isnan(gemiddeld_inkomen) AND gemiddeld_inkomen BETWEEN 10000 AND 200000 THEN gemiddeld_inkomen END AS gemiddeld_inkomen,
       CASE WHEN NOT isnan(pct_eigenaar) AND pct_eigenaar BETWEEN 0 AND 100 THEN pct_eigenaar END AS pct_eigenaar,
       CASE WHEN NOT isnan(bevolkingsdichtheid) AND bevolkingsdichtheid BETWEEN 0 AND 30000 THEN bevolkingsdichtheid END AS bevolkingsdichtheid,
       CASE WHEN inwoners <> 0 THEN inwoners END AS inwoners,
       oppervlakte_km2, is_synthetic, loaded_at
FROM cbs_wijk_data
WHERE wijk_code IS NOT NULL
)
SELECT wijk_code, wijk_naam, gemeente, gemiddelde_woningwaarde, gemiddeld_inkomen, pct_eigenaar, bevolkingsdichtheid, inwoners, oppervlakte_km2, is_synthetic, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY wijk_code ORDER BY loaded_at DESC NULLS LAST, wijk_naam DESC NULLS LAST, gemeente DESC NULLS LAST, gemiddelde_woningwaarde DESC NULLS LAST, gemiddeld_inkomen DESC NULLS LAST, pct_eigenaar DESC NULLS LAST, bevolkingsdichtheid DESC NULLS LAST, inwoners DESC NULLS LAST, oppervlakte_km2 DESC NULLS LAST, is_synthetic DESC NULLS LAST) AS rn
  FROM s
) t
WHERE rn = 1
),
postcode_district_bridge AS (
SELECT postcode_4digit, min(wijk_code) AS wijk_code
FROM (
  SELECT trim(replace(postcode_code, 'PC', '')) AS postcode_4digit, trim(wijk_code) AS wijk_code
  FROM cbs_postcode_codes
  WHERE starts_with(postcode_code, 'PC')
) b
WHERE postcode_4digit IS NOT NULL AND postcode_4digit <> '' AND wijk_code IS NOT NULL AND wijk_code <> ''
GROUP BY postcode_4digit
),
postcode_stats AS (
SELECT postcode_4digit, median(CAST(woz_waarde AS DOUBLE)) AS median_woz_in_postcode,
       count(*) AS n_properties_in_postcode
FROM latest_valuations
GROUP BY postcode_4digit
),
properties_enriched AS (
SELECT a.bag_id, a.straatnaam, a.huisnummer, a.postcode, a.postcode_4digit, a.stad, a.gemeente,
       a.gebruiksdoel, a.oppervlakte_m2, a.bouwjaar, a.leeftijd_jaar, a.status,
       w.woz_waarde, w.woz_waarde_log, w.peildatum AS woz_peildatum, w.gebruikscategorie,
       ps.median_woz_in_postcode, ps.n_properties_in_postcode,
       e.energielabel, e.energielabel_score, e.energieindex, e.gebouwtype,
       d.wijk_code, d.wijk_naam, d.gemiddelde_woningwaarde AS wijk_gemiddelde_waarde,
       d.gemiddeld_inkomen AS wijk_gemiddeld_inkomen, d.pct_eigenaar AS wijk_pct_eigenaar,
       d.bevolkingsdichtheid AS wijk_bevolkingsdichtheid,
       CAST(w.woz_waarde IS NULL AS INTEGER) AS is_woz_missing,
       CAST(e.energielabel IS NULL AS INTEGER) AS is_ep_missing,
       CAST(d.wijk_code IS NULL AS INTEGER) AS is_cbs_missing
FROM latest_addresses a
LEFT JOIN latest_valuations w ON a.postcode = w.postcode AND a.huisnummer = w.huisnummer
LEFT JOIN latest_energy_labels e ON a.postcode = e.postcode AND a.huisnummer = e.huisnummer
LEFT JOIN postcode_stats ps ON a.postcode_4digit = ps.postcode_4digit
LEFT JOIN postcode_district_bridge b ON a.postcode_4digit = b.postcode_4digit
LEFT JOIN latest_districts d ON b.wijk_code = d.wijk_code
WHERE a.oppervlakte_m2 IS NOT NULL
)
SELECT median(CAST(energielabel_score AS DOUBLE)) AS median_energielabel_score,
       median(oppervlakte_m2) AS median_oppervlakte,
       median(wijk_gemiddeld_inkomen) AS median_wijk_inkomen,
       median(wijk_gemiddelde_waarde) AS median_wijk_waarde,
       median(wijk_pct_eigenaar) AS median_wijk_pct_eigenaar,
       median(wijk_bevolkingsdichtheid) AS median_bevolkingsdichtheid
FROM properties_enriched
WHERE woz_waarde IS NOT NULL
