WITH s AS (SELECT DISTINCT ON (session_id) * FROM charge_sessions ORDER BY session_id)
SELECT s.session_id, s.vehicle_id, v.capacity_kwh, s.power_w, coalesce(s.efficiency, 0.8) AS efficiency_used,
       CASE WHEN v.capacity_kwh IS NOT NULL AND s.power_w > 0 AND coalesce(s.efficiency, 0.8) > 0
            THEN v.capacity_kwh * 1000 / (s.power_w * coalesce(s.efficiency, 0.8)) END AS hours
FROM s LEFT JOIN vehicles v USING (vehicle_id)
