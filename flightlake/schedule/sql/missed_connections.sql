SELECT airline, airport_code, count(*) AS connections,
    count(*) FILTER (broken OR gap + delay_out - delay_in < 30) AS missed
FROM (
    SELECT i.airline, o.origin_airport AS airport_code,
        o.planned_minute - i.planned_minute - i.scheduled_time AS gap,
        coalesce(i.arrival_delay, 0) AS delay_in,
        coalesce(o.departure_delay, 0) AS delay_out,
        i.cancelled = 1 OR i.diverted = 1 OR o.cancelled = 1 AS broken
    FROM facts i JOIN facts o ON i.airline = o.airline AND i.destination_airport = o.origin_airport
    WHERE i.scheduled_time > 0 AND gap BETWEEN 45 AND 120
)
GROUP BY airline, airport_code
