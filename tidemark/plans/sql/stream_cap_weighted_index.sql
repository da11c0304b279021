SELECT * FROM $cap_weighted_index
