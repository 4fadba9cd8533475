WITH header_columns AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_position,
        unnest(fields) AS column_name
    FROM header_lines
),
cells AS (
    SELECT c.*, nullif(r.fields[column_position], '') AS cell
    FROM header_columns c LEFT JOIN record_lines r USING (file_name)
)
SELECT file_name, column_position, column_name,
    CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) IS NOT TRUE THEN 'string'
         WHEN bool_or(contains(cell, '.')) THEN 'double'
         WHEN count(try_cast(cell AS INT)) = count(cell) THEN 'int'
         WHEN count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
         ELSE 'double' END AS inferred_type,
    count(cell) AS filled_values
FROM cells
GROUP BY file_name, column_position, column_name
