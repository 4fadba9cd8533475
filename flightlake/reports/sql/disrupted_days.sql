SELECT flight_date, count(*) AS total_flights, sum(cancelled)::BIGINT AS total_cancelled,
    count(*) FILTER (flight_status = 'Delayed') AS total_delayed_flights,
    row_number() OVER (ORDER BY total_delayed_flights DESC, flight_date NULLS FIRST)::INT
        AS row_rank
FROM silver
GROUP BY flight_date
