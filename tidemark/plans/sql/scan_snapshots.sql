WITH files AS (
    SELECT market_id, split_part(file_name, '_', 1) AS source_name, file_name,
        [
            [
                regexp_replace(cell, '^"(.*)"$$', '\1')
                FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ]
            FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line != ''
        ] AS grid
    FROM snapshot_files
    WHERE regexp_full_match(file_name, '(?s)(market|onchain|search|social)_.*\.csv')
    QUALIFY row_number() OVER (PARTITION BY market_id, file_name ORDER BY written_at DESC, file_id DESC) = 1
), cells AS (
    SELECT * EXCLUDE (line), line[list_position(header, 'date')] AS date_text,
        [
            if(
                regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(try_cast(cell AS DOUBLE)),
                try_cast(cell AS DOUBLE),
                NULL
            )
            FOR cell IN line
        ] AS numbers
    FROM (
        SELECT * EXCLUDE (grid), grid[1] AS header, unnest(grid[2:]) AS line,
            unnest(range(1, len(grid)))::INT AS line_no
        FROM files
    )
)
SELECT market_id, source_name, file_name, line_no, try_cast(date_text AS DATE) AS obs_date,
    if(source_name = 'market', numbers[list_position(header, 'crypto_index')], NULL) AS price_index,
    if(source_name = 'market', numbers[list_position(header, 'dollarVolume')], NULL) AS dollar_volume,
    if(source_name = 'market', numbers[list_position(header, 'total_market_cap')], NULL) AS total_market_cap,
    if(source_name = 'onchain', numbers[list_position(header, 'address #')], NULL) AS active_addresses,
    if(source_name = 'onchain', numbers[list_position(header, 'blockUsd')], NULL) AS onchain_usd,
    if(source_name = 'search', numbers[list_position(header, 'google trends')], NULL) AS search_interest,
    if(source_name = 'social', numbers[list_position(header, 'total count')], NULL) AS social_score
FROM cells
WHERE regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND obs_date IS NOT NULL
