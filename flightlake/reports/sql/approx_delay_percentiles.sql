SELECT airline, month_start, len(delays) AS measured_flights,
    delays[(50 * len(delays) + 99) // 100] AS p50,
    delays[(90 * len(delays) + 99) // 100] AS p90,
    delays[(99 * len(delays) + 99) // 100] AS p99
FROM (
    SELECT airline, month_start, list(arrival_delay ORDER BY arrival_delay) AS delays
    FROM facts
    WHERE airline IS NOT NULL AND flight_date IS NOT NULL AND arrival_delay IS NOT NULL
    GROUP BY airline, ROLLUP (month_start)
)
