WITH RECURSIVE vertices AS MATERIALIZED (
    SELECT DISTINCT country, lon1, lat1
    FROM restricted_airspace JOIN {{border_segments}} ON lower(country) = lower(country_name)
), touching AS MATERIALIZED (
    SELECT DISTINCT a.country AS one, b.country AS other FROM vertices AS a JOIN vertices AS b USING (lon1, lat1)
), reach AS (
    SELECT country AS zone_name, country AS member FROM restricted_airspace
    UNION
    SELECT zone_name, other FROM reach JOIN touching ON member = one
)
SELECT zone_name AS restricted_zone, min(member) AS block_name, count(DISTINCT member) AS block_zones,
       count(DISTINCT icao24) AS block_aircraft
FROM reach LEFT JOIN {{risk_pairs}} AS pair ON pair.restricted_zone = member AND zone_status = 'INSIDE'
GROUP BY zone_name
