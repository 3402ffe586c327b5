SELECT r.request_id, r.key_hash,
       (k.key_hash IS NOT NULL) OR (k.key_hash IS NULL AND coalesce(starts_with(r.api_key, 'demo_'), false)) AS authorised,
       CASE WHEN k.key_hash IS NOT NULL THEN coalesce(k.plan, 'free')
            WHEN coalesce(starts_with(r.api_key, 'demo_'), false) THEN 'pro' END AS plan,
       k.key_hash IS NULL AND coalesce(starts_with(r.api_key, 'demo_'), false) AS is_demo
FROM (SELECT request_id, api_key,
             CASE WHEN api_key IS NOT NULL AND api_key <> '' THEN sha256(api_key) END AS key_hash
      FROM valuation_requests) r
LEFT JOIN api_keys k ON r.key_hash = k.key_hash
