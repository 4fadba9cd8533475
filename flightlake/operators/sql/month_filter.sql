SELECT * FROM flights WHERE month = 1
