SELECT airline, year, month, count(*) AS cancelled_flights,
    count(*) FILTER (reason = 'A') AS by_carrier,
    count(*) FILTER (reason = 'B') AS by_weather,
    count(*) FILTER (reason = 'C') AS by_air_system,
    count(*) FILTER (reason = 'D') AS by_security,
    count(*) FILTER (reason IS NULL OR reason NOT IN ('A', 'B', 'C', 'D')) AS by_unknown
FROM (SELECT *, upper(trim(cancellation_reason, ' ')) AS reason FROM flights WHERE cancelled = 1)
GROUP BY airline, year, month
