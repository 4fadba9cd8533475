SELECT origin_airport AS airport_code, count(*) AS turns,
    avg(ground) AS avg_planned_ground,
    avg(ground + departure_delay - inbound_delay) AS avg_actual_ground,
    count(*) FILTER (inbound_delay > 15) AS late_inbound,
    count(*) FILTER (inbound_delay > 15 AND departure_delay > 15) AS passed_on
FROM aircraft_turns
GROUP BY origin_airport
