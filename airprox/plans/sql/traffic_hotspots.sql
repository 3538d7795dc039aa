WITH RECURSIVE dense AS MATERIALIZED (
    SELECT floor(latitude * 4)::INT AS cell_y, floor(longitude * 4)::INT AS cell_x, count(*) AS positions
    FROM flights WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY cell_y, cell_x
    QUALIFY positions >= 2 * avg(positions) OVER ()
), reach AS (
    SELECT cell_y, cell_x, cell_y AS y, cell_x AS x FROM dense
    UNION
    SELECT reach.cell_y, reach.cell_x, dense.cell_y, dense.cell_x
    FROM reach, range(-1, 2) AS up(dy), range(-1, 2) AS across(dx), dense
    WHERE dense.cell_y = y + dy AND dense.cell_x = x + dx
)
SELECT own.cell_y, own.cell_x, own.positions, min((y, x))[1] AS hotspot_y, min((y, x))[2] AS hotspot_x,
       count(*) AS hotspot_cells, sum(other.positions)::BIGINT AS hotspot_positions
FROM dense AS own JOIN reach USING (cell_y, cell_x) JOIN dense AS other ON other.cell_y = y AND other.cell_x = x
GROUP BY ALL
