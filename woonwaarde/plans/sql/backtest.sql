WITH kept AS (
  SELECT * FROM observed_sales
  WHERE postcode IS NOT NULL
    AND huisnummer BETWEEN 1 AND 9999
    AND oppervlakte_m2 > 10 AND oppervlakte_m2 < 600
    AND (bouwjaar IS NULL OR bouwjaar BETWEEN 1600 AND 2024)
    AND sale_price IS NOT NULL AND sale_price > 0
),
raw AS (
  SELECT *, CAST(trunc((oppervlakte_m2 * 3800.0) * (coalesce(CASE upper(trim(energielabel))
            WHEN 'A+++' THEN 10 WHEN 'A++' THEN 9 WHEN 'A+' THEN 8 WHEN 'A' THEN 7
            WHEN 'B' THEN 6 WHEN 'C' THEN 5 WHEN 'D' THEN 4 WHEN 'E' THEN 3
            WHEN 'F' THEN 2 WHEN 'G' THEN 1 END, 5) / 6.0)) AS BIGINT) AS raw_estimate FROM kept
),
bt AS (
  SELECT postcode, huisnummer, oppervlakte_m2, energielabel, bouwjaar, sale_price, sale_date,
         CAST(round_even(CAST(trunc(CAST(raw_estimate AS DOUBLE)) AS BIGINT), -3) AS BIGINT) AS avm_prediction
  FROM raw
),
backtest AS (
  SELECT *, abs(sale_price - avm_prediction) AS absolute_error,
         CAST(abs(sale_price - avm_prediction) AS DOUBLE) / sale_price * 100.0 AS pct_error
  FROM bt
)
SELECT * FROM backtest
