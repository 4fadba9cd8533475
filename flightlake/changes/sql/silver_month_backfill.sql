SELECT year, month, count(*) AS total_flights,
    count(*) FILTER (
        arrival_delay > 15 AND cancelled IS DISTINCT FROM 1 AND diverted IS DISTINCT FROM 1
    ) AS total_delayed_flights
FROM (
    SELECT * FROM flights WHERE (year = 2024 AND month = 1) IS NOT TRUE
    UNION ALL
    SELECT * FROM merged_flights WHERE year = 2024 AND month = 1
) f
LEFT JOIN airlines a ON f.airline = a.iata_code
LEFT JOIN airports o ON f.origin_airport = o.iata_code
LEFT JOIN airports d ON f.destination_airport = d.iata_code
GROUP BY year, month
