WITH plans AS (
SELECT r.request_id, r.key_hash,
       (k.key_hash IS NOT NULL) OR (k.key_hash IS NULL AND coalesce(starts_with(r.api_key, 'demo_'), false)) AS authorised,
       CASE WHEN k.key_hash IS NOT NULL THEN coalesce(k.plan, 'free')
            WHEN coalesce(starts_with(r.api_key, 'demo_'), false) THEN 'pro' END AS plan,
       k.key_hash IS NULL AND coalesce(starts_with(r.api_key, 'demo_'), false) AS is_demo
FROM (SELECT request_id, api_key,
             CASE WHEN api_key IS NOT NULL AND api_key <> '' THEN sha256(api_key) END AS key_hash
      FROM valuation_requests) r
LEFT JOIN api_keys k ON r.key_hash = k.key_hash
),
valid AS (
SELECT request_id,
       list_filter([
         CASE WHEN postcode IS NULL THEN 'postcode' END,
         CASE WHEN huisnummer IS NULL OR NOT (huisnummer BETWEEN 1 AND 9999) THEN 'huisnummer' END,
         CASE WHEN oppervlakte_m2 IS NULL OR NOT (oppervlakte_m2 > 10 AND oppervlakte_m2 < 600) THEN 'oppervlakte_m2' END,
         CASE WHEN bouwjaar IS NOT NULL AND NOT (bouwjaar BETWEEN 1600 AND 2024) THEN 'bouwjaar' END
       ], lambda x: x IS NOT NULL) AS errors,
       coalesce(gebruiksdoel, 'wonen') AS gebruiksdoel
FROM valuation_requests
),
rate AS (
SELECT request_id, client_ip, date_trunc('minute', requested_at) AS minute_start,
       CAST(row_number() OVER (PARTITION BY client_ip, date_trunc('minute', requested_at)
                               ORDER BY requested_at, request_id) AS INTEGER) AS n_in_minute
FROM valuation_requests
),
base AS (
  SELECT q.request_id, q.requested_at, p.key_hash, p.plan, p.authorised, p.is_demo,
         strftime(q.requested_at, '%Y%m') AS month,
         CASE WHEN NOT p.authorised THEN 401
              WHEN len(v.errors) > 0 THEN 422
              WHEN r.n_in_minute > 60 THEN 429 END AS pre
  FROM valuation_requests q
  JOIN plans p USING (request_id)
  JOIN valid v USING (request_id)
  JOIN rate r USING (request_id)
),
numbered AS (
  SELECT *, CASE WHEN pre IS NULL AND NOT is_demo THEN
              row_number() OVER (PARTITION BY key_hash, month, (pre IS NULL AND NOT is_demo)
                                 ORDER BY requested_at, request_id) END AS n
  FROM base
),
admitted AS (
  SELECT request_id, key_hash, plan, is_demo, authorised, month, requested_at,
         CASE WHEN pre IS NOT NULL THEN pre
              WHEN n > CASE plan WHEN 'free' THEN 10 WHEN 'pro' THEN 500 WHEN 'enterprise' THEN 999999 ELSE 10 END THEN 429
              ELSE 200 END AS status,
         CASE WHEN pre = 401 THEN 'unauthorised' WHEN pre = 422 THEN 'invalid' WHEN pre = 429 THEN 'rate'
              WHEN n > CASE plan WHEN 'free' THEN 10 WHEN 'pro' THEN 500 WHEN 'enterprise' THEN 999999 ELSE 10 END THEN 'quota' END AS reason
  FROM numbered
)
SELECT request_id, key_hash, plan, month, CAST(status AS INTEGER) AS status, reason FROM admitted
