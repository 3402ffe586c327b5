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
