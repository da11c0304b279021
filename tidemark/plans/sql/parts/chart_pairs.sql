-- Each price of the usable market charts with every volume of the same millisecond.
WITH sides AS (
    SELECT market_id, run_date, fetched_at, side, json_extract(json_extract(doc, side), '$$[*]') AS points
    FROM $usable_responses, (VALUES ('prices'), ('total_volumes')) AS names(side)
    WHERE feed = 'market_chart'
), points AS MATERIALIZED (
    SELECT *, (point ->> 0)::DOUBLE::BIGINT AS epoch_millis, (point ->> 1)::DOUBLE AS value
    FROM (SELECT * EXCLUDE (points), unnest(points) AS point, generate_subscripts(points, 1) AS pos FROM sides)
)
SELECT market_id, run_date, fetched_at, epoch_millis, make_timestamp(epoch_millis * 1000)::DATE AS obs_date,
    price.value AS price_index, volume.value AS dollar_volume, [price.pos, volume.pos] AS pos
FROM points AS price JOIN points AS volume USING (market_id, run_date, fetched_at, epoch_millis)
WHERE price.side = 'prices' AND volume.side = 'total_volumes'
