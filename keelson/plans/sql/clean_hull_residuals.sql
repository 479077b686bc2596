-- Least squares of least norm by Gram-Schmidt. Each column of the design is kept with the combination of original
-- columns that it is. A column that vanishes gives a direction in which the coefficients are free to be shortened.
WITH RECURSIVE designs AS (
    SELECT ship_id, curve, list(y ORDER BY day) AS y,
           [list(1::DOUBLE), list(x1 ORDER BY day), list(x2 ORDER BY day), list(x3 ORDER BY day)] AS design
    FROM clean_hull_equations
    WHERE is_reference AND y + x1 + x2 + x3 IS NOT NULL
    GROUP BY ship_id, curve
    HAVING curve = 'fuel' OR count(*) >= 20
), solving AS (
    SELECT ship_id, curve, y, design, [[1, 0, 0, 0], [0, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1]]::DOUBLE[][] AS recipes,
           [0, 0, 0, 0]::DOUBLE[] AS coefficients, []::DOUBLE[][] AS free
    FROM designs
    UNION ALL
    SELECT ship_id, curve,
           list_transform(y, lambda v, i: v - along_y * design[1][i]),
           list_transform(design, lambda c, k: list_transform(c, lambda v, i: v - along[k] * design[1][i]))[2:],
           list_transform(recipes, lambda r, k: list_transform(r, lambda v, i: v - along[k] * recipes[1][i]))[2:],
           list_transform(coefficients, lambda v, i: v + along_y * recipes[1][i]),
           CASE WHEN scale = 0 THEN list_append(free, recipes[1]) ELSE free END
    FROM (
        SELECT *, scale * list_dot_product(y, design[1]) AS along_y,
               list_transform(design, lambda c: scale * list_dot_product(c, design[1])) AS along
        FROM (
            SELECT *, list_dot_product(design[1], design[1]) AS norm,
                   CASE WHEN norm > 1e-20 THEN 1 / norm ELSE 0 END AS scale
            FROM solving WHERE len(design) > 0
        )
    )
), shortening AS (
    SELECT ship_id, curve, list_append(free, coefficients) AS vectors FROM solving WHERE len(design) = 0
    UNION ALL
    SELECT ship_id, curve,
           list_transform(vectors[2:], lambda w: list_transform(w, lambda v, i:
               v - vectors[1][i] * list_dot_product(w, vectors[1]) / list_dot_product(vectors[1], vectors[1])))
    FROM shortening WHERE len(vectors) > 1
)
SELECT ship_id, day, curve, vectors IS NOT NULL AS has_fit,
       vectors[1][1] + vectors[1][2] * x1 + vectors[1][3] * x2 + vectors[1][4] * x3 AS fitted, y - fitted AS residual
FROM clean_hull_equations
LEFT JOIN (SELECT * FROM shortening WHERE len(vectors) = 1) USING (ship_id, curve)
WHERE NOT speed_suspect
