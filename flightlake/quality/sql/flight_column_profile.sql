WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM flights) ON COLUMNS(*) INTO NAME column_name VALUE cell
),
sized AS (
    SELECT column_name, cell,
        CASE WHEN column_type = 'VARCHAR' THEN length(cell) ELSE cell::BIGINT END AS size
    FROM (DESCRIBE flights) LEFT JOIN cells USING (column_name)
)
SELECT column_name,
    (SELECT count(*) FROM flights) AS row_count,
    (SELECT count(*) FROM flights) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    min(size) AS min_value,
    max(size) AS max_value
FROM sized
GROUP BY column_name
