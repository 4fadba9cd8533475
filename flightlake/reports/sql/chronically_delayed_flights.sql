SELECT airline, flight_number, origin_airport, destination_airport, month_start,
    count(DISTINCT flight_date)::INT AS service_days,
    (count(DISTINCT flight_date) FILTER (flight_status <> 'OnTime'))::INT AS disrupted_days
FROM facts
WHERE airline IS NOT NULL AND flight_number IS NOT NULL AND origin_airport IS NOT NULL
  AND destination_airport IS NOT NULL AND flight_date IS NOT NULL
GROUP BY ALL
HAVING service_days >= 5 AND disrupted_days > service_days / 2
