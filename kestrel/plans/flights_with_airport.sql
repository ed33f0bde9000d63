SELECT f.Month, f.UniqueCarrier, f.Origin, f.Dest, a.airport, a.city, a.state, a.country
FROM flights f JOIN airports a ON f.Origin = a.iata
