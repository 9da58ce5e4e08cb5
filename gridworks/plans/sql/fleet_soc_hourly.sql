WITH r AS (SELECT DISTINCT ON (vehicle_id, ts) * FROM fleet_readings ORDER BY vehicle_id, ts), last AS (
    SELECT fleet_id, vehicle_id, date_trunc('hour', ts) AS hour, arg_max(charge_kwh, ts) AS c
    FROM r WHERE charge_kwh IS NOT NULL GROUP BY ALL
)
SELECT fleet_id, hour, count(*) AS vehicles, sum(c) AS total_kwh, avg(c) AS mean_kwh, min(c) AS min_kwh, max(c) AS max_kwh
FROM last GROUP BY ALL
