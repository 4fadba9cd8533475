SELECT DISTINCT airline FROM flights WHERE month = 1
