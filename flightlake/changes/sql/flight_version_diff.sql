WITH versions AS (
    SELECT *, struct_pack(year, month, day, airline, flight_number, origin_airport) AS flight_key
    FROM (
        SELECT *, false AS is_new FROM flights UNION ALL SELECT *, true FROM merged_flights
    )
),
keys AS (
    SELECT flight_key, sum(before)::BIGINT AS old_rows, sum(after)::BIGINT AS new_rows
    FROM (
        SELECT * EXCLUDE (is_new), count_if(NOT is_new) AS before, count_if(is_new) AS after
        FROM versions GROUP BY ALL
    )
    GROUP BY flight_key HAVING bool_or(before <> after)
),
lone_values AS (
    SELECT DISTINCT flight_key, name, list_position(names, name) AS place
    FROM (
        SELECT flight_key, is_new, to_json(v) AS cells, json_keys(cells) AS names,
            unnest(json_keys(to_json(v))) AS name
        FROM versions v SEMI JOIN keys USING (flight_key)
    )
    WHERE name <> 'is_new'
    GROUP BY flight_key, name, place, json_extract_string(cells, name)
    HAVING count(DISTINCT is_new) = 1
)
SELECT unnest(flight_key), difference, old_rows, new_rows,
    if(difference = 'changed', coalesce(changed, ''), NULL) AS changed_columns
FROM (
    SELECT *, if(old_rows = 0, 'added', if(new_rows = 0, 'removed', 'changed')) AS difference
    FROM keys
)
LEFT JOIN (
    SELECT flight_key, string_agg(name, ',' ORDER BY place) AS changed FROM lone_values GROUP BY 1
) USING (flight_key)
