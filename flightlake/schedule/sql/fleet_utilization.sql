SELECT airline, month_start,
    count(DISTINCT tail_number) AS aircraft,
    count(DISTINCT (tail_number, flight_date)) AS aircraft_days,
    count(*) / aircraft_days AS legs_per_day,
    sum(elapsed_time) / 60 / aircraft_days AS block_hours_per_day
FROM (
    SELECT airline, month_start, tail_number, flight_date, max(elapsed_time) AS elapsed_time
    FROM facts
    WHERE flown AND facts.elapsed_time > 0
      AND airline IS NOT NULL AND tail_number IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY airline, month_start, tail_number, flight_date, flight_number, origin_airport,
        scheduled_departure
)
GROUP BY airline, month_start
