SELECT grouping(airline, origin_airport, month_start)::INT AS rolled_up,
    airline, origin_airport, month_start,
    count(*) AS total_flights,
    sum(cancelled)::BIGINT AS total_cancelled,
    count(*) FILTER (delayed) AS total_delayed_flights,
    avg(arrival_delay) AS avg_arrival_delay
FROM facts
GROUP BY CUBE (airline, origin_airport, month_start)
HAVING count(*) > 0
