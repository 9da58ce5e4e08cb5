WITH RECURSIVE e0 AS (
    SELECT DISTINCT ON (event_id) * FROM battery_events ORDER BY event_id
), ev AS (
    SELECT event_id, vehicle_id, ts, seq, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action, rate_kw, hours, received_at
    FROM e0
), clean AS (
    SELECT *, action IN ('charge', 'discharge') AND rate_kw IS NOT NULL AND hours IS NOT NULL AS applies
    FROM ev
)
SELECT v.fleet_id, CAST(c.ts AS DATE) AS day, count(*) AS events, count(DISTINCT c.vehicle_id) AS vehicles,
       coalesce(sum(c.rate_kw * c.hours) FILTER (WHERE c.action = 'charge'), 0) AS charged_kwh,
       coalesce(sum(c.rate_kw * c.hours) FILTER (WHERE c.action = 'discharge'), 0) AS discharged_kwh
FROM clean c JOIN vehicles v USING (vehicle_id) WHERE c.applies GROUP BY ALL
