WITH pk AS (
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
)
SELECT request_id, status, place_id, lat, lon FROM res
