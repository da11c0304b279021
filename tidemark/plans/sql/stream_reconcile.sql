SELECT * FROM $reconcile_snapshots
