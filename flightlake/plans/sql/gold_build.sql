SELECT 'airline_performance' AS gold_table, airline_name, NULL::DATE AS flight_date,
    * EXCLUDE (airline_name)
FROM gold_airlines
UNION ALL BY NAME
SELECT 'daily_summary' AS gold_table, * FROM gold_days
