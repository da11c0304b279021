WITH winners AS MATERIALIZED $stream_snapshot_files
SELECT * FROM $index_of_winners
