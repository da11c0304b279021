SELECT market_id, run_date, fetched_at, feed, entry_no::INT AS entry_no,
    make_timestamp((point ->> 'x')::DOUBLE::BIGINT * 1000000)::DATE AS obs_date, (point ->> 'y')::DOUBLE AS value
FROM (
    SELECT * EXCLUDE (points), unnest(points) AS point, generate_subscripts(points, 1) AS entry_no
    FROM (
        SELECT * EXCLUDE (doc), json_extract(doc, '$$.values[*]') AS points
        FROM $usable_responses
        WHERE feed IN ('address_chart', 'usd_chart')
    )
)
