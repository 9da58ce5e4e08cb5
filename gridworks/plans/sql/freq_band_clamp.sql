WITH r AS (SELECT DISTINCT ON (vehicle_id, ts) * FROM fleet_readings ORDER BY vehicle_id, ts)
SELECT vehicle_id, ts, fleet_id, frequency_hz,
       CASE WHEN frequency_hz IS NOT NULL THEN least(greatest(frequency_hz, 49.8), 50.2) END AS clamped_hz,
       CASE WHEN frequency_hz < 49.8 THEN 'low' WHEN frequency_hz > 50.2 THEN 'high' END AS excursion
FROM r
