-- Every ring of every Polygon or MultiPolygon in country_borders, as written.
WITH shapes AS (
    SELECT * EXCLUDE (border), row_number() OVER () AS border_no,
           CASE border ->> 'type'
               WHEN 'Polygon' THEN [try_cast(border -> 'coordinates' AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN try_cast(border -> 'coordinates' AS DOUBLE[][][][])
           END AS polygons
    FROM country_borders
), polygons AS (
    SELECT * EXCLUDE (polygons), generate_subscripts(polygons, 1)::INT - 1 AS polygon_no, unnest(polygons) AS rings
    FROM shapes
)
SELECT * EXCLUDE (rings), generate_subscripts(rings, 1)::INT - 1 AS ring_no, unnest(rings) AS ring FROM polygons
