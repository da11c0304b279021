WITH RECURSIVE cells AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY market_id ORDER BY is_backfill DESC, run_date) AS file_no
    FROM $log_lines
    WHERE source_name = 'search'
    QUALIFY row_number() OVER (PARTITION BY market_id, is_backfill, run_date, obs_date ORDER BY line_no) = 1
), files AS MATERIALIZED (
    SELECT own.market_id, own.file_no,
        sum(own.search_interest) FILTER (earlier.search_interest IS NOT NULL) AS own_sum,
        sum(earlier.search_interest) FILTER (own.search_interest IS NOT NULL) AS earlier_sum
    FROM cells AS own
    LEFT JOIN cells AS earlier
        ON earlier.market_id = own.market_id AND earlier.obs_date = own.obs_date AND earlier.file_no = own.file_no - 1
    GROUP BY ALL
), chains AS (
    SELECT market_id, file_no, 1 AS chain_no, 1::DOUBLE AS scale_factor FROM files WHERE file_no = 1
    UNION ALL
    SELECT files.market_id, files.file_no, chain_no + if(own_sum > 0 AND earlier_sum > 0, 0, 1),
        if(own_sum > 0 AND earlier_sum > 0, scale_factor * earlier_sum / own_sum, 1)
    FROM chains JOIN files ON files.market_id = chains.market_id AND files.file_no = chains.file_no + 1
)
SELECT market_id, obs_date, chain_no, scale_factor, search_interest * scale_factor AS chained_interest
FROM cells JOIN chains USING (market_id, file_no)
QUALIFY row_number() OVER (PARTITION BY market_id, obs_date ORDER BY is_backfill, run_date) = 1
