SELECT origin_airport, isodow(planned)::INT AS weekday, hour(planned)::INT AS departure_hour,
    count(*) AS total_flights,
    count(*) FILTER (delayed) AS total_delayed_flights,
    avg(departure_delay) AS avg_departure_delay
FROM facts
WHERE planned IS NOT NULL
GROUP BY ALL
