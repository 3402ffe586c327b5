SELECT postcode_4digit, min(wijk_code) AS wijk_code
FROM (
  SELECT trim(replace(postcode_code, 'PC', '')) AS postcode_4digit, trim(wijk_code) AS wijk_code
  FROM cbs_postcode_codes
  WHERE starts_with(postcode_code, 'PC')
) b
WHERE postcode_4digit IS NOT NULL AND postcode_4digit <> '' AND wijk_code IS NOT NULL AND wijk_code <> ''
GROUP BY postcode_4digit
