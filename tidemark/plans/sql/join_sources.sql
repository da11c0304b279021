WITH winners AS MATERIALIZED $reconcile_snapshots
SELECT * FROM $joined_winners
