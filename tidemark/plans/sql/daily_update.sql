WITH lines AS $upsert_snapshots,
winners AS MATERIALIZED $winners_of_lines
SELECT * FROM $index_of_winners
