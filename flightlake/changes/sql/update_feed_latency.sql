SELECT airline, len(lags) AS updates,
    lags[(50 * len(lags) + 99) // 100] AS median_days,
    lags[(90 * len(lags) + 99) // 100] AS p90_days,
    lags[(99 * len(lags) + 99) // 100] AS p99_days
FROM (
    SELECT airline, list(days ORDER BY days) AS lags
    FROM (
        SELECT airline, (issued_at::DATE - try(make_date(year, month, day)))::INT AS days
        FROM keyed_updates
        WHERE year BETWEEN 1 AND 9999
    )
    WHERE days IS NOT NULL
    GROUP BY airline
)
