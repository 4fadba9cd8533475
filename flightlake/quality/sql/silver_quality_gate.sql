WITH checked AS (
    SELECT
        NOT EXISTS (SELECT 1 FROM airlines WHERE iata_code = f.airline) AS unknown_airline,
        NOT EXISTS (SELECT 1 FROM airports WHERE iata_code = origin_airport) AS unknown_origin,
        NOT EXISTS (SELECT 1 FROM airports WHERE iata_code = destination_airport)
            AS unknown_destination,
        flight_date IS NULL AS invalid_date,
        coalesce(flight_date > DATE '2024-03-01', false) AS future_date,
        coalesce(cancelled NOT IN (0, 1) OR diverted NOT IN (0, 1), true) AS bad_flag
    FROM facts f
),
failures AS (
    SELECT count(nullif(COLUMNS(*), false))
    FROM (SELECT *, greatest(*COLUMNS(*)) AS "any" FROM checked)
)
SELECT rule_name, failed_rows, (SELECT count(*) FROM flights) AS checked_rows
FROM (UNPIVOT failures ON COLUMNS(*) INTO NAME rule_name VALUE failed_rows)
