WITH cut_offs AS (
    SELECT unnest(['2023-01-01', '2023-07-01', '2024-01-01', '2024-07-01'])::DATE AS as_of
),
issued AS (SELECT * FROM cut_offs JOIN keyed_updates ON issued_at < as_of),
states AS (
    SELECT as_of, airline, cancelled, diverted, arrival_delay
    FROM (SELECT * FROM cut_offs, flights)
    ANTI JOIN issued USING (as_of, year, month, day, airline, flight_number, origin_airport)
    UNION ALL
    SELECT as_of, airline, cancelled, diverted, arrival_delay FROM issued
    QUALIFY change_type <> 'delete' AND 1 = row_number() OVER (
        PARTITION BY as_of, year, month, day, airline, flight_number, origin_airport
        ORDER BY issued_at DESC, update_id DESC
    )
)
SELECT as_of, airline, count(*) AS total_flights, sum(cancelled)::BIGINT AS total_cancelled,
    count(*) FILTER (
        arrival_delay > 15 AND cancelled IS DISTINCT FROM 1 AND diverted IS DISTINCT FROM 1
    ) AS total_delayed_flights
FROM states
GROUP BY as_of, airline
