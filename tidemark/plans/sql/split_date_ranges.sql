SELECT *, chunk_start || ' ' || chunk_end AS timeframe
FROM (
    SELECT request_id, market_id, k + 1 AS chunk_no, greatest(start, end_date - 270 * k - 269) AS chunk_start,
        end_date - 270 * k AS chunk_end
    FROM (
        SELECT *, end_date - coalesce(days_back, 730) AS start,
            unnest(range(coalesce(days_back, 730) // 270 + 1))::INT AS k
        FROM backfill_requests
    )
    WHERE end_date - 270 * k > start
)
