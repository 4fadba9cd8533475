SELECT airline, cause,
    count(*) FILTER (minutes > 0) AS affected_flights,
    coalesce(sum(minutes) FILTER (minutes > 0), 0)::BIGINT AS delay_minutes,
    delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY airline), 0) * 100 AS minutes_share
FROM (
    SELECT airline,
        unnest(['air_system', 'security', 'airline', 'late_aircraft', 'weather']) AS cause,
        unnest([air_system_delay, security_delay, airline_delay, late_aircraft_delay,
            weather_delay]) AS minutes
    FROM facts WHERE delayed
)
GROUP BY airline, cause
