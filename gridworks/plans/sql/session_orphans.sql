WITH s AS (SELECT DISTINCT ON (session_id) * FROM charge_sessions ORDER BY session_id)
SELECT session_id, vehicle_id, plug_in FROM s WHERE vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)
