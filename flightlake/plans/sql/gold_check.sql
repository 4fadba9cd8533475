SELECT 'airline_performance' AS table_name, true AS readable, count(*) AS row_count,
    'airline_name:string,total_flights:bigint,total_cancelled:bigint,avg_arrival_delay:double,'
    || 'total_delayed_flights:bigint,cancellation_rate:double,delay_rate:double' AS table_schema
FROM gold_airlines
UNION ALL
SELECT 'daily_summary', true, count(*),
    'flight_date:date,total_flights:bigint,total_cancelled:bigint,avg_departure_delay:double'
FROM gold_days
