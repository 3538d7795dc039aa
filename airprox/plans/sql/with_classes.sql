-- The rows of `positions` with their four classes.
SELECT *,
       CASE WHEN abs(vertical_rate) > 500 THEN if(vertical_rate > 0, 'CLIMBING', 'DESCENDING')
            ELSE 'CRUISING' END AS flight_phase,
       ['SLOW', 'LOW SPEED', 'CRUISE SPEED', 'HIGH SPEED']
           [1 + len([1 FOR knots IN [100, 300, 500] IF velocity > knots])] AS speed_category,
       ['VERY LOW', 'LOW ALTITUDE', 'MID ALTITUDE', 'HIGH ALTITUDE']
           [1 + len([1 FOR feet IN [10000, 20000, 35000] IF altitude > feet])] AS altitude_category,
       CASE WHEN heading < 0 OR heading > 360 THEN NULL WHEN heading <= 45 OR heading >= 315 THEN 'NORTH'
            WHEN heading <= 135 THEN 'EAST' WHEN heading <= 225 THEN 'SOUTH' WHEN heading < 315 THEN 'WEST'
       END AS heading_direction
FROM positions
