SELECT request_id, client_ip, minute_start, n_in_minute, n_in_minute > 60 AS is_rate_limited
FROM (
SELECT request_id, client_ip, date_trunc('minute', requested_at) AS minute_start,
       CAST(row_number() OVER (PARTITION BY client_ip, date_trunc('minute', requested_at)
                               ORDER BY requested_at, request_id) AS INTEGER) AS n_in_minute
FROM valuation_requests
) t
