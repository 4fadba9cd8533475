SELECT airline_name, total_flights, total_cancelled, cancellation_rate,
    row_number() OVER (ORDER BY cancellation_rate DESC NULLS LAST, airline_name NULLS FIRST)::INT
        AS row_rank
FROM airline_measures
