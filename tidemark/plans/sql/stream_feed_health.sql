SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status IS NULL) AS timed_out,
    count(DISTINCT market_id) FILTER (http_status IS DISTINCT FROM 200) AS markets_failed
FROM (SELECT DISTINCT * EXCLUDE (body_text) FROM feed_payloads)
GROUP BY ALL
