WITH RECURSIVE e0 AS (
    SELECT DISTINCT ON (event_id) * FROM battery_events ORDER BY event_id
), ev AS (
    SELECT event_id, vehicle_id, ts, seq, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action, rate_kw, hours, received_at
    FROM e0
), clean AS (
    SELECT *, action IN ('charge', 'discharge') AND rate_kw IS NOT NULL AND hours IS NOT NULL AS applies
    FROM ev
)
SELECT event_id, vehicle_id, ts, seq, action, rate_kw, hours, applies,
       CASE WHEN applies THEN CASE WHEN action = 'charge' THEN rate_kw * hours ELSE -(rate_kw * hours) END END AS energy_kwh,
       received_at
FROM clean
