SELECT origin_airport, destination_airport, sum(cancelled) / count(*) * 100 AS cancellation_rate
FROM flights
GROUP BY ALL
