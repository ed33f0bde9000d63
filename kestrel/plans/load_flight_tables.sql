SELECT 'flights' AS table_name, count(*) AS rows FROM flights
UNION ALL SELECT 'carriers', count(*) FROM carriers
UNION ALL SELECT 'airports', count(*) FROM airports
