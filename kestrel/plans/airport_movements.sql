SELECT Month, UniqueCarrier, Origin, Dest, 'origin' AS role, Origin AS iata FROM flights
UNION ALL
SELECT Month, UniqueCarrier, Origin, Dest, 'dest' AS role, Dest AS iata FROM flights
