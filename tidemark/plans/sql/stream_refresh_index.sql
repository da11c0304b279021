SELECT * FROM $sentiment_index
