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
