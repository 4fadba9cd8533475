SELECT file_name, line_no,
    CASE WHEN len(fields) <> len(names) THEN 'field_count'
         WHEN list_bool_or([
             fields[list_position(names, name)] <> '' AND ints[list_position(names, name)] IS NULL
             FOR name IN ['departure_delay', 'arrival_delay', 'distance', 'diverted', 'cancelled']
         ]) THEN 'bad_number'
         WHEN ints[list_position(names, 'year')] NOT BETWEEN 1 AND 9999 OR try(make_date(
             ints[list_position(names, 'year')],
             ints[list_position(names, 'month')],
             ints[list_position(names, 'day')]
         )) IS NULL THEN 'bad_date'
    END AS reason,
    line_text
FROM typed_lines
WHERE reason IS NOT NULL
