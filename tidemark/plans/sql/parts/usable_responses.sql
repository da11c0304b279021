WITH usable AS MATERIALIZED (SELECT * FROM $responses WHERE reason IS NULL)
SELECT * FROM usable
