WITH p AS (
    SELECT page_id, fetched_at,
           CASE WHEN json_valid(body) AND starts_with(trim(body), '[') THEN from_json(body,
               '[{"ID": "BIGINT", "UUID": "VARCHAR", "NumberOfPoints": "INTEGER", "AddressInfo": {"Title": "VARCHAR", "AddressLine1": "VARCHAR", "Town": "VARCHAR", "CountryISO": "VARCHAR", "Latitude": "DOUBLE", "Longitude": "DOUBLE"}}]')
           END AS s
    FROM station_pages
), o AS (
    SELECT page_id, fetched_at, unnest(s) AS o, unnest(range(len(s))) AS pos FROM p WHERE s IS NOT NULL
), objs AS (
    SELECT o.ID AS station_id, o.AddressInfo.Title AS title, o.AddressInfo.AddressLine1 AS address_line1,
           o.AddressInfo.Town AS town, o.AddressInfo.CountryISO AS country, o.AddressInfo.Latitude AS latitude,
           o.AddressInfo.Longitude AS longitude, o.NumberOfPoints AS points, fetched_at, page_id, pos
    FROM o WHERE o.ID IS NOT NULL
), catalog AS (
    SELECT station_id, title, address_line1, town, country, latitude, longitude, points, fetched_at, page_id FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn FROM objs)
    WHERE rn = 1
), us AS (
    SELECT station_id, title, address_line1, latitude, longitude,
           CASE WHEN title IS NULL AND address_line1 IS NULL THEN NULL ELSE concat_ws(chr(10), title, address_line1) END AS label
    FROM catalog WHERE country = 'US' AND latitude IS NOT NULL AND longitude IS NOT NULL
), allst AS (
    SELECT station_id, latitude, longitude FROM catalog WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), d AS (
    SELECT p.place_id, a.station_id, 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0, pow(sin((radians(a.latitude) - radians(p.lat)) / 2), 2) + cos(radians(p.lat)) * cos(radians(a.latitude)) * pow(sin((radians(a.longitude) - radians(p.lon)) / 2), 2))))) AS km
    FROM places p, allst a
)
SELECT p.place_id, coalesce(count(d.station_id) FILTER (WHERE d.km <= 25.0), 0) AS stations_within,
       arg_min(d.station_id, (d.km, d.station_id)) AS nearest_station_id, min(d.km) AS nearest_km
FROM places p LEFT JOIN d USING (place_id) GROUP BY p.place_id
