SELECT airline, flight_number, origin_airport, destination_airport, planned AS planned_departure, ((
    SELECT min(n.planned_minute) FROM facts n
    WHERE n.flown AND n.origin_airport = c.origin_airport
      AND n.destination_airport = c.destination_airport
      AND n.planned_minute - c.planned_minute BETWEEN 1 AND 48 * 60
) - planned_minute)::INT AS wait_minutes
FROM facts c
WHERE cancelled = 1 AND planned IS NOT NULL
  AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
