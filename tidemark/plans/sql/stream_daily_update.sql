SELECT * FROM $daily_update
