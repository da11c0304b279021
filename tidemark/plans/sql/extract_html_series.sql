WITH pages AS (
    SELECT DISTINCT market_id, run_date, fetched_at,
        regexp_extract_all(
            regexp_extract(html, '(?s)new Dygraph\(.*?(\[\[.*?\]\])', 1), '\["\d{4}/\d{2}/\d{2}",[\d.]+\]'
        ) AS pairs
    FROM chart_pages
    WHERE http_status = 200
)
SELECT market_id, run_date, fetched_at, entry_no::INT AS entry_no,
    try_strptime(pair[3:12], '%Y/%m/%d')::DATE AS obs_date,
    try_cast(pair[15:-2] AS DOUBLE) AS social_score
FROM (SELECT * EXCLUDE (pairs), unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS entry_no FROM pages)
QUALIFY bool_and(obs_date IS NOT NULL AND social_score IS NOT NULL) OVER (PARTITION BY market_id, run_date, fetched_at)
