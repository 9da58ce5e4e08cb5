WITH s AS (SELECT DISTINCT ON (session_id) * FROM charge_sessions ORDER BY session_id)
SELECT station_id, CAST(plug_in AS DATE) AS day, count(*) AS sessions, count(DISTINCT vehicle_id) AS vehicles,
       coalesce(sum((epoch_us(plug_out) - epoch_us(plug_in)) / 3600000000.0), 0) AS plugged_hours,
       count(*) FILTER (WHERE plug_out IS NULL) AS open_sessions
FROM s WHERE station_id IS NOT NULL GROUP BY ALL
