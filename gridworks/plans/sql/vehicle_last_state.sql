WITH r AS (SELECT DISTINCT ON (vehicle_id, ts) * FROM fleet_readings ORDER BY vehicle_id, ts), last AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC) AS rn FROM r WHERE charge_kwh IS NOT NULL
)
SELECT vehicle_id, fleet_id, ts, charge_kwh, frequency_hz FROM last WHERE rn = 1
