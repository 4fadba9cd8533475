"""Three small synthetic CSV exports with upper-case headers and a column not in the schema."""

FLIGHTS_CSV = """\
YEAR,MONTH,DAY,AIRLINE,FLIGHT_NUMBER,ORIGIN_AIRPORT,DESTINATION_AIRPORT,DEPARTURE_TIME,\
DEPARTURE_DELAY,ARRIVAL_DELAY,DISTANCE,DIVERTED,CANCELLED,REMARKS
2015,1,2,C1,1,P0,P9,0005,70,61,100,0,0,gate change
2015,1,1,C0,2,P0,P1,0810,10,15,100,0,0,
2015,1,1,C0,3,P1,P0,1020,20,16,100,0,0,
2015,1,2,C9,4,P1,P0,,,,100,0,1,
2015,2,1,C0,5,P0,P1,0800,0,-5,100,0,0,
2015,,1,C0,6,P0,P1,0800,0,-5,100,0,0,
"""

_EXPORTS = {
    "flights": FLIGHTS_CSV,
    "airlines": 'IATA_CODE,AIRLINE\nC0,Alpha\nC1," Beta, ""B"" "\n',
    "airports": "IATA_CODE,AIRPORT,CITY,STATE\nP0,Zero Field,Zero,N\nP1,One Field,One,S\n",
}


def write_exports(output_dir, *names):
    """Write the named CSV exports (all three by default) and return the directory path."""
    for name in names or _EXPORTS:
        (output_dir / f"{name}.csv").write_text(_EXPORTS[name])
    return str(output_dir)
