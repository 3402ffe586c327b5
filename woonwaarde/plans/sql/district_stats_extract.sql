-- One row per WK district on the district-statistics pages.
WITH rows AS (
    SELECT unnest(json_extract(body, '$.value[*]')) AS v
    FROM api_payloads
    WHERE source = 'cbs_kerncijfers'
)
SELECT
    trim(v ->> '$.WijkenEnBuurten') AS wijk_code,
    trim(v ->> '$.Gemeentenaam_1') AS gemeente,
    TRY_CAST(v ->> '$.GemiddeldeWoningwaarde_17' AS DOUBLE) AS gemiddelde_woningwaarde,
    TRY_CAST(v ->> '$.GemiddeldInkomenPerInwoner_66' AS DOUBLE) AS gemiddeld_inkomen,
    TRY_CAST(v ->> '$.PercentageEigenaarBewoner_22' AS DOUBLE) AS pct_eigenaar,
    TRY_CAST(v ->> '$.BevolkingsDichtheid_33' AS DOUBLE) AS bevolkingsdichtheid,
    TRY_CAST(v ->> '$.AantalInwoners_5' AS INTEGER) AS inwoners,
    TRY_CAST(v ->> '$.OppervlakteTotaal_107' AS DOUBLE) AS oppervlakte_km2
FROM rows
WHERE starts_with(v ->> '$.WijkenEnBuurten', 'WK')
