WITH shares AS (
    SELECT column_name, month_start, value, count(*) AS uses,
        uses / sum(uses) OVER (PARTITION BY column_name, month_start) AS share
    FROM (
        SELECT date_trunc('month', flight_date)::DATE AS month_start, COLUMNS(* EXCLUDE (
            year, month, day, day_of_week, flight_date, flight_status, is_long_delay
        ))::VARCHAR
        FROM marked_flights WHERE flight_date IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (month_start))))
    GROUP BY column_name, month_start, value
),
compared AS (
    SELECT column_name, month_start, value, sum(uses) AS uses, sum(share) AS change,
        bool_or(share < 0) AS was_there
    FROM (
        FROM shares
        UNION ALL
        SELECT column_name, (month_start + INTERVAL 1 MONTH)::DATE, value, 0, -share FROM shares
    )
    GROUP BY ALL
)
SELECT column_name, month_start, sum(uses)::BIGINT AS row_count,
    sum(if(value IS NULL, uses, 0))::BIGINT AS null_count,
    if(bool_or(was_there), sum(abs(change)) / 2, NULL) AS drift,
    if(bool_or(was_there), sum(if(value IS NULL OR was_there, 0, uses)), NULL)::BIGINT
        AS new_value_rows
FROM compared
GROUP BY column_name, month_start
HAVING row_count > 0
