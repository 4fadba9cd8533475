-- Views that every query's SQL definition may use.
WITH marked_flights AS (
    SELECT *,
        CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS flight_date,
        CASE WHEN cancelled = 1 THEN 'Cancelled'
             WHEN diverted = 1 THEN 'Diverted'
             WHEN arrival_delay > 15 THEN 'Delayed'
             ELSE 'OnTime' END AS flight_status,
        coalesce(arrival_delay > 60, false) AS is_long_delay
    FROM flights
),
facts AS (
    SELECT *,
        flight_status = 'Delayed' AS delayed,
        flight_status IN ('Delayed', 'OnTime') AS flown,
        date_trunc('month', flight_date)::DATE AS month_start,
        CASE WHEN scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60
             THEN (scheduled_departure // 100 * 60 + scheduled_departure % 100)::BIGINT
        END AS clock,
        flight_date::TIMESTAMP + to_minutes(clock) AS planned,
        (flight_date - DATE '1970-01-01') * 1440 + clock AS planned_minute
    FROM marked_flights
),
enriched AS (
    SELECT f.*, a.airline AS airline_name,
        o.airport AS origin_airport_name, o.city AS origin_city, o.state AS origin_state,
        d.airport AS dest_airport_name, d.city AS dest_city, d.state AS dest_state
    FROM marked_flights f
    LEFT JOIN airlines a ON f.airline = a.iata_code
    LEFT JOIN airports o ON f.origin_airport = o.iata_code
    LEFT JOIN airports d ON f.destination_airport = d.iata_code
),
silver AS (SELECT * FROM enriched WHERE month = 1),
-- Figures are rounded from their shortest decimal form, as Spark does.
airline_measures AS (
    SELECT airline_name,
        count(*) AS total_flights,
        sum(cancelled)::BIGINT AS total_cancelled,
        count(*) FILTER (flight_status = 'Delayed') AS total_delayed_flights,
        round(avg(arrival_delay)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_arrival_delay,
        round(avg(departure_delay)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_departure_delay,
        round((total_cancelled / total_flights * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
            AS cancellation_rate,
        round((total_delayed_flights / total_flights * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
            AS delay_rate
    FROM silver
    GROUP BY airline_name
),
airlines_by_delay AS (
    SELECT *,
        row_number() OVER (
            ORDER BY avg_arrival_delay DESC NULLS LAST, airline_name NULLS FIRST
        )::INT AS row_rank
    FROM airline_measures
),
gold_airlines AS (
    SELECT airline_name, total_flights, total_cancelled, avg_arrival_delay,
        total_delayed_flights, cancellation_rate, delay_rate
    FROM airline_measures
),
gold_days AS (
    SELECT flight_date,
        count(*) AS total_flights,
        sum(cancelled)::BIGINT AS total_cancelled,
        round(avg(departure_delay)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_departure_delay
    FROM silver
    GROUP BY flight_date
),
reports AS (
    SELECT f AS report,
        (year, month, day, airline, flight_number, origin_airport) AS flight_key,
        CASE WHEN year IS NULL OR month IS NULL OR day IS NULL OR airline IS NULL
               OR flight_number IS NULL OR origin_airport IS NULL THEN f END AS unkeyed,
        list_count([unpack(COLUMNS(*)::VARCHAR)]) AS filled
    FROM flights f
),
distinct_flights AS (
    SELECT unnest(report), copies
    FROM (
        SELECT report, count(*) OVER (PARTITION BY flight_key, unkeyed) AS copies
        FROM reports
        QUALIFY 1 = row_number() OVER (
            PARTITION BY flight_key, unkeyed
            ORDER BY filled DESC,
                report.day_of_week DESC, report.tail_number DESC, report.destination_airport DESC,
                report.scheduled_departure DESC, report.departure_time DESC,
                report.departure_delay DESC, report.taxi_out DESC, report.wheels_off DESC,
                report.scheduled_time DESC, report.elapsed_time DESC, report.air_time DESC,
                report.distance DESC, report.wheels_on DESC, report.taxi_in DESC,
                report.scheduled_arrival DESC, report.arrival_time DESC, report.arrival_delay DESC,
                report.diverted DESC, report.cancelled DESC, report.cancellation_reason DESC,
                report.air_system_delay DESC, report.security_delay DESC,
                report.airline_delay DESC, report.late_aircraft_delay DESC,
                report.weather_delay DESC
        )
    )
),
keyed_updates AS (
    SELECT DISTINCT * FROM flight_updates
    WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
      AND airline IS NOT NULL AND flight_number IS NOT NULL AND origin_airport IS NOT NULL
),
merged_flights AS (
    SELECT * FROM flights
    ANTI JOIN keyed_updates USING (year, month, day, airline, flight_number, origin_airport)
    UNION ALL
    SELECT * EXCLUDE (update_id, issued_at, change_type) FROM keyed_updates
    QUALIFY change_type <> 'delete' AND 1 = row_number() OVER (
        PARTITION BY year, month, day, airline, flight_number, origin_airport
        ORDER BY issued_at DESC, update_id DESC
    )
),
aircraft_legs AS (
    SELECT *, row_number() OVER (
        PARTITION BY tail_number
        ORDER BY planned, origin_airport, destination_airport,
            scheduled_time, departure_delay, arrival_delay
    ) AS leg
    FROM (
        SELECT DISTINCT tail_number, planned, planned_minute, origin_airport, destination_airport,
            scheduled_time, departure_delay, arrival_delay
        FROM facts WHERE flown
    )
    WHERE COLUMNS(*) IS NOT NULL
),
aircraft_turns AS (
    SELECT b.*, a.planned AS inbound_planned, a.origin_airport AS inbound_origin,
        a.arrival_delay AS inbound_delay,
        b.planned_minute - a.planned_minute - a.scheduled_time AS ground
    FROM aircraft_legs a
    JOIN aircraft_legs b ON a.tail_number = b.tail_number AND a.leg + 1 = b.leg
    WHERE a.destination_airport = b.origin_airport AND ground BETWEEN 0 AND 240
),
split_lines AS (
    SELECT *, [
        CASE WHEN starts_with(field, '"')
             THEN replace(regexp_extract(field, '(?s)^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
                  || regexp_extract(field, '(?s)^"((?:[^"]|"")*)"?(.*)', 2)
             ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
    ] AS fields
    FROM flight_lines
),
header_lines AS (
    SELECT * FROM split_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
),
record_lines AS (
    SELECT l.*, [lower(name) FOR name IN h.fields] AS names
    FROM split_lines l JOIN header_lines h USING (file_name)
    WHERE l.line_text NOT IN ('', h.line_text)
),
typed_lines AS (
    SELECT *,
        [try_cast(regexp_extract(field, '^(-?[0-9]+)(\.[0-9]+)?$', 1) AS BIGINT)
         FOR field IN fields] AS bigints,
        [try_cast(number AS INT) FOR number IN bigints] AS ints
    FROM record_lines
)
