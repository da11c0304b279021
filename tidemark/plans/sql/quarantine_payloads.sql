SELECT * EXCLUDE (doc) FROM $responses WHERE reason IS NOT NULL
