SELECT * FROM gold_days ORDER BY flight_date NULLS FIRST LIMIT 5
