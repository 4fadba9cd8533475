WITH months AS (
    SELECT airline, month_start, count(*) AS total_flights,
        count(*) FILTER (delayed) / count(*) * 100 AS delay_rate
    FROM facts
    WHERE airline IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, a.delay_rate AS previous_month_rate, b.delay_rate AS previous_year_rate,
    rank() OVER (PARTITION BY m.month_start ORDER BY m.delay_rate)::INT AS month_rank
FROM months m
LEFT JOIN months a ON a.airline = m.airline AND a.month_start + INTERVAL 1 MONTH = m.month_start
LEFT JOIN months b ON b.airline = m.airline AND b.month_start + INTERVAL 1 YEAR = m.month_start
