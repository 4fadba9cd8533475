WITH counted_once AS (
    SELECT (SELECT min(airline) FROM airlines WHERE iata_code = f.airline) AS name,
        count(*) AS flights,
        count(*) FILTER (
            arrival_delay > 15 AND cancelled IS DISTINCT FROM 1 AND diverted IS DISTINCT FROM 1
        ) / count(*) * 100 AS rate
    FROM distinct_flights f
    WHERE month = 1
    GROUP BY name
)
SELECT airline_name, total_flights, coalesce(flights, 0) AS distinct_flights, delay_rate,
    round(rate::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS distinct_delay_rate
FROM airline_measures LEFT JOIN counted_once ON airline_name IS NOT DISTINCT FROM name
