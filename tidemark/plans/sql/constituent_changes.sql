WITH lists AS MATERIALIZED $top_n_by_cap,
steps AS (
    SELECT *, lag(run_date) OVER (PARTITION BY market_id ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT market_id, run_date FROM lists)
    QUALIFY previous_date IS NOT NULL
)
SELECT steps.*, coin_id, if(lists.run_date = steps.run_date, 'enter', 'exit') AS movement, cap_rank, market_cap
FROM steps JOIN lists ON lists.market_id = steps.market_id AND lists.run_date IN (steps.run_date, previous_date)
QUALIFY count(*) OVER (PARTITION BY steps.market_id, steps.run_date, coin_id) = 1
