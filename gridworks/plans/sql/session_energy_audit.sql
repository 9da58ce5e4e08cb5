WITH s AS (
    SELECT DISTINCT ON (session_id) * FROM charge_sessions ORDER BY session_id
), r AS (
    SELECT DISTINCT vehicle_id, ts, charge_kwh FROM fleet_readings WHERE charge_kwh IS NOT NULL
), m AS (
    SELECT s.session_id, s.vehicle_id, count(*) AS readings,
           date_diff('microsecond', min(r.ts), max(r.ts)) / 3600000000.0 AS covered_hours,
           arg_max(r.charge_kwh, r.ts) - arg_min(r.charge_kwh, r.ts) AS measured_kwh,
           any_value(s.power_w) AS power_w, any_value(s.efficiency) AS efficiency
    FROM s JOIN r ON r.vehicle_id = s.vehicle_id AND r.ts >= s.plug_in AND (s.plug_out IS NULL OR r.ts <= s.plug_out)
    GROUP BY s.session_id, s.vehicle_id HAVING count(*) > 1
), p AS (
    SELECT *, power_w / 1000 * coalesce(efficiency, 0.80) * covered_hours AS possible_kwh FROM m
)
SELECT session_id, vehicle_id, readings, covered_hours, measured_kwh, possible_kwh,
       round(abs(measured_kwh), 3) > possible_kwh AS excess
FROM p
