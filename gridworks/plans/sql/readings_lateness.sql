WITH r AS (SELECT DISTINCT ON (vehicle_id, ts) * FROM fleet_readings ORDER BY vehicle_id, ts)
SELECT fleet_id, date_trunc('hour', ts) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 60) AS late,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 60) / count(*) AS share_late
FROM r GROUP BY ALL
