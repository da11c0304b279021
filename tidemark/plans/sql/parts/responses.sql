-- Every distinct response with its parsed `doc`, and the `reason` if it is unusable.
WITH landed AS (
    SELECT DISTINCT false AS is_backfill, * FROM feed_payloads
    UNION ALL BY NAME
    SELECT DISTINCT true AS is_backfill, 1 AS page_no, * FROM history_payloads
), parsed AS MATERIALIZED (
    -- DuckDB lets trailing commas, NaN and Infinity pass, so look for them outside of strings.
    SELECT *, ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numbers, ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'] AS optional_numbers,
        if(
            NOT regexp_matches(regexp_replace(body_text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'),
            try_cast(body_text AS JSON),
            NULL
        ) AS doc
    FROM landed
)
SELECT is_backfill, market_id, feed, run_date, fetched_at, page_no, doc,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http'
        WHEN body_text IS NULL OR regexp_full_match(body_text, '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'syntax'
        WHEN CASE
            WHEN page_no != 1 AND feed != 'markets' THEN false
            WHEN feed = 'markets' AND NOT is_backfill THEN json_type(doc) = 'ARRAY' AND [] = [
                coin FOR coin IN json_extract(doc, '$$[*]') IF NOT (
                    json_type(coin) = 'OBJECT'
                    AND list_has_all(['VARCHAR', 'NULL'], json_type(coin, ['id', 'symbol']))
                    AND list_has_all(optional_numbers, json_type(coin, ['market_cap', 'current_price', 'total_volume']))
                )
            ]
            WHEN feed = 'global' AND NOT is_backfill THEN json_type(doc, '$$.data.total_volume.usd') IN optional_numbers
            WHEN feed = 'addresses' AND NOT is_backfill THEN json_type(doc, '$$.values[#-1].y') IN numbers
            WHEN feed = 'chain_stats' AND NOT is_backfill THEN
                json_type(doc) = 'OBJECT'
                    AND coalesce(json_type(doc, 'estimated_transaction_volume_usd') IN numbers, true)
            WHEN feed = 'fear_greed' THEN json_type(doc, 'data') = 'ARRAY' AND [] = [
                entry FOR entry IN json_extract(doc, '$$.data[*]') IF (
                    json_type(entry, ['timestamp', 'value']) = ['VARCHAR', 'VARCHAR']
                    AND regexp_full_match(entry ->> 'timestamp', '[0-9]+')
                    AND try_cast(entry ->> 'timestamp' AS DOUBLE) < 253402300800
                    AND regexp_full_match(entry ->> 'value', '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                ) IS NOT TRUE
            ]
            WHEN feed = 'market_chart' AND is_backfill THEN
                json_type(doc, ['prices', 'total_volumes']) = ['ARRAY', 'ARRAY'] AND [] = [
                    point FOR point IN json_extract(doc, '$$.prices[*]') || json_extract(doc, '$$.total_volumes[*]')
                    IF (
                        json_array_length(point) = 2
                        AND json_type(point, '$$[0]') IN numbers
                        AND json_type(point, '$$[1]') IN optional_numbers
                        AND try_cast(point ->> 0 AS DOUBLE) % 1 = 0
                        AND try_cast(point ->> 0 AS DOUBLE) BETWEEN 0 AND 253402300799999
                    ) IS NOT TRUE
                ]
            WHEN feed IN ('address_chart', 'usd_chart') AND is_backfill THEN [] = [
                point FOR point IN json_extract(doc, '$$.values[*]') IF (
                    json_type(point, 'x') IN numbers
                    AND coalesce(json_type(point, 'y'), 'NULL') IN optional_numbers
                    AND try_cast(point ->> 'x' AS DOUBLE) % 1 = 0
                    AND try_cast(point ->> 'x' AS DOUBLE) BETWEEN 0 AND 253402300799
                ) IS NOT TRUE
            ] AND json_array_length(doc, 'values') > 0
        END THEN NULL
        ELSE 'shape'
    END AS reason
FROM parsed
