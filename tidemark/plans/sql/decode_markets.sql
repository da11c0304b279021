SELECT market_id, run_date, fetched_at, page_no, entry_no::INT AS entry_no, coin ->> 'id' AS coin_id,
    coin ->> 'symbol' AS symbol, (coin ->> 'market_cap')::DOUBLE AS market_cap,
    (coin ->> 'current_price')::DOUBLE AS current_price, (coin ->> 'total_volume')::DOUBLE AS total_volume
FROM (
    SELECT * EXCLUDE (coins), unnest(coins) AS coin, generate_subscripts(coins, 1) AS entry_no
    FROM (SELECT * EXCLUDE (doc), json_extract(doc, '$$[*]') AS coins FROM $usable_responses WHERE feed = 'markets')
)
