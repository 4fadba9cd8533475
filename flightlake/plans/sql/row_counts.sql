SELECT 'flights' AS table_name, count(*) AS row_count FROM flights
UNION ALL SELECT 'airlines', count(*) FROM airlines
UNION ALL SELECT 'airports', count(*) FROM airports
UNION ALL SELECT 'flight_lines', count(*) FROM flight_lines
UNION ALL SELECT 'flight_updates', count(*) FROM flight_updates
