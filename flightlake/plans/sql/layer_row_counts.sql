SELECT 'bronze' AS layer, 'flights' AS table_name, count(*) AS row_count,
    count(*) AS flights_covered
FROM flights WHERE month = 1
UNION ALL SELECT 'bronze', 'airlines', count(*), NULL FROM airlines
UNION ALL SELECT 'bronze', 'airports', count(*), NULL FROM airports
UNION ALL SELECT 'silver', 'flights_enriched', count(*), count(*) FROM silver
UNION ALL SELECT 'gold', 'airline_performance', count(*), (SELECT count(*) FROM silver)
FROM gold_airlines
UNION ALL SELECT 'gold', 'daily_summary', count(*), (SELECT count(*) FROM silver) FROM gold_days
