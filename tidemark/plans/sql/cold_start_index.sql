WITH lines AS (SELECT * FROM $loaded_histories UNION ALL BY NAME SELECT *, false AS is_backfill FROM $stream_ingest),
winners AS MATERIALIZED $winners_of_lines
SELECT * FROM $index_of_winners
