SELECT d.airline, d.flight_date,
    count(*) FILTER (f.flight_date = d.flight_date) AS total_flights,
    count(*) AS flights_7d,
    count(*) FILTER (delayed) / count(*) * 100 AS delay_rate_7d,
    avg(arrival_delay) AS avg_arrival_delay_7d
FROM (SELECT DISTINCT airline, flight_date FROM facts) d
JOIN facts f ON f.airline IS NOT DISTINCT FROM d.airline
    AND f.flight_date BETWEEN d.flight_date - 6 AND d.flight_date
GROUP BY d.airline, d.flight_date
