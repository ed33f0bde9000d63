SELECT iata, airport, city, state, country, lat, long FROM airports
