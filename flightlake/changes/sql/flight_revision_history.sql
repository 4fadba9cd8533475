SELECT update_id, year, month, day, airline, flight_number, origin_airport,
    (row_number() OVER revisions)::INT AS revision,
    issued_at AS valid_from,
    lead(issued_at) OVER revisions AS valid_to,
    CASE WHEN change_type = 'delete' THEN 'Deleted'
         WHEN cancelled = 1 THEN 'Cancelled'
         WHEN diverted = 1 THEN 'Diverted'
         WHEN arrival_delay > 15 THEN 'Delayed'
         ELSE 'OnTime' END AS flight_status,
    lag(flight_status) OVER revisions AS previous_status
FROM keyed_updates
WINDOW revisions AS (
    PARTITION BY year, month, day, airline, flight_number, origin_airport
    ORDER BY issued_at, update_id
)
