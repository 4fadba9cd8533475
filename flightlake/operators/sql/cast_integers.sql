SELECT file_name, line_no,
    ints[list_position(names, 'departure_delay')] AS departure_delay,
    ints[list_position(names, 'arrival_delay')] AS arrival_delay,
    ints[list_position(names, 'cancelled')] AS cancelled,
    ints[list_position(names, 'diverted')] AS diverted,
    ints[list_position(names, 'distance')] AS distance
FROM typed_lines
