-- The first eigenvector and eigenvalue of each of the caller's `matrices` (series, i, j, r).
-- Squared again and again, a matrix tends to a multiple of that vector's outer product with itself.
WITH RECURSIVE nested AS (
    SELECT series, list(line ORDER BY i) AS m
    FROM (SELECT series, i, list(r ORDER BY j) AS line FROM matrices GROUP BY ALL)
    GROUP BY series
), powers AS (
    SELECT series, m, m AS p, 0 AS step FROM nested
    UNION ALL
    SELECT series, m, [[list_dot_product(a, b) / norm FOR b IN p] FOR a IN p], step + 1
    FROM (SELECT *, greatest(list_dot_product(flatten(p), flatten(p)), 1e-300) AS norm FROM powers WHERE step < 36)
)
SELECT series, v, list_dot_product(v, [list_dot_product(line, v) FOR line IN m]) AS eigenvalue
FROM (
    SELECT series, m, [entry / greatest(size[largest], 1e-300) FOR entry IN p[largest]] AS v
    FROM (
        SELECT *, list_position([entry >= list_max(size) - 1e-9 FOR entry IN size], true) AS largest
        FROM (SELECT *, list_transform(p, lambda line, i: sqrt(line[i])) AS size FROM powers WHERE step = 36)
    )
)
