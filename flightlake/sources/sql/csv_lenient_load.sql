SELECT file_name, line_no,
    ints[list_position(names, 'year')] AS year,
    ints[list_position(names, 'month')] AS month,
    ints[list_position(names, 'day')] AS day,
    nullif(fields[list_position(names, 'airline')], '') AS airline,
    bigints[list_position(names, 'flight_number')] AS flight_number,
    nullif(fields[list_position(names, 'origin_airport')], '') AS origin_airport,
    nullif(fields[list_position(names, 'destination_airport')], '') AS destination_airport,
    ints[list_position(names, 'departure_time')] AS departure_time,
    ints[list_position(names, 'departure_delay')] AS departure_delay,
    ints[list_position(names, 'arrival_delay')] AS arrival_delay,
    ints[list_position(names, 'distance')] AS distance,
    ints[list_position(names, 'diverted')] AS diverted,
    ints[list_position(names, 'cancelled')] AS cancelled
FROM typed_lines
