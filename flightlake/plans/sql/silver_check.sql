WITH flight_columns AS (
    SELECT list([column_name, CASE column_type WHEN 'INTEGER' THEN 'int'
        WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END]) AS described
    FROM (DESCRIBE flights)
),
silver_columns AS (
    SELECT described || [
        ['flight_date', 'date'], ['flight_status', 'string'], ['is_long_delay', 'boolean'],
        ['airline_name', 'string'], ['origin_airport_name', 'string'], ['origin_city', 'string'],
        ['origin_state', 'string'], ['dest_airport_name', 'string'], ['dest_city', 'string'],
        ['dest_state', 'string']
    ] AS described
    FROM flight_columns
)
SELECT unnest(described)[1] AS column_name,
    generate_subscripts(described, 1)::INT AS column_position,
    unnest(described)[2] AS data_type,
    (SELECT count(*) FROM silver) AS row_count
FROM silver_columns
