SELECT floor(latitude * 2)::INT AS cell_y, floor(longitude * 2)::INT AS cell_x, count(*) AS positions,
       (sum(count(*)) OVER ())::BIGINT AS total
FROM flights
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY cell_y, cell_x
QUALIFY positions * 1000 >= total
