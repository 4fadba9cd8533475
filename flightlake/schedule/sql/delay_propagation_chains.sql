WITH RECURSIVE passing_turns AS (
    SELECT * FROM aircraft_turns WHERE inbound_delay > 15 AND departure_delay > 15
),
chains AS (
    SELECT tail_number, inbound_planned AS root_departure, inbound_origin AS root_airport,
        destination_airport AS last_airport, 2 AS legs,
        departure_delay::BIGINT AS knock_on_minutes, leg
    FROM passing_turns t
    WHERE NOT EXISTS (
        SELECT 1 FROM passing_turns WHERE tail_number = t.tail_number AND leg = t.leg - 1
    )
    UNION ALL
    SELECT c.tail_number, root_departure, root_airport, t.destination_airport, legs + 1,
        knock_on_minutes + t.departure_delay, t.leg
    FROM chains c JOIN passing_turns t ON t.tail_number = c.tail_number AND t.leg = c.leg + 1
)
SELECT * EXCLUDE (leg) FROM chains c
WHERE NOT EXISTS (SELECT 1 FROM passing_turns WHERE tail_number = c.tail_number AND leg = c.leg + 1)
