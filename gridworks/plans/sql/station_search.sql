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
), pk AS (
    SELECT *, lower(trim(regexp_replace(nfc_normalize(name), '\s+', ' ', 'g'))) AS k FROM places
), best AS (
    SELECT k, place_id, lat, lon FROM (
        SELECT *, row_number() OVER (PARTITION BY k ORDER BY population DESC, place_id) AS rn FROM pk) WHERE rn = 1
), rq AS (
    SELECT *, lower(trim(regexp_replace(nfc_normalize(place), '\s+', ' ', 'g'))) AS k FROM place_requests
), res AS (
    SELECT rq.request_id, rq.requested_at,
           CASE WHEN rq.k IS NULL OR rq.k = '' THEN 'empty' WHEN b.place_id IS NULL THEN 'unknown' ELSE 'resolved' END AS status,
           b.place_id, b.lat, b.lon
    FROM rq LEFT JOIN best b ON b.k = rq.k AND rq.k <> ''
), d AS (
    SELECT r.request_id, u.station_id, 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0, pow(sin((radians(u.latitude) - radians(r.lat)) / 2), 2) + cos(radians(r.lat)) * cos(radians(u.latitude)) * pow(sin((radians(u.longitude) - radians(r.lon)) / 2), 2))))) AS distance_km,
           u.latitude, u.longitude, u.label
    FROM res r, us u WHERE r.status = 'resolved'
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, station_id, distance_km, latitude, longitude, label FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance_km, station_id) AS rank FROM d) WHERE rank <= 10
