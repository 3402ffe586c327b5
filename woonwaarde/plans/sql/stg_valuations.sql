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
