WITH v AS (
    SELECT *, CASE WHEN lower(regexp_replace(supply, '^\s+|\s+$', '', 'g')) IN ('dc', 'ac1', 'ac3')
                   THEN lower(regexp_replace(supply, '^\s+|\s+$', '', 'g')) END AS supply_norm
    FROM vehicles
), rated AS (
    SELECT *, CASE supply_norm WHEN 'dc' THEN voltage_v WHEN 'ac1' THEN voltage_v / sqrt(2)
                               WHEN 'ac3' THEN voltage_v * sqrt(3) / sqrt(2) END AS v_eff
    FROM v
), rating AS (
    SELECT vehicle_id, fleet_id, supply_norm, capacity_kwh,
           CASE WHEN capacity_kwh IS NOT NULL AND c_rate IS NOT NULL AND v_eff > 0 THEN capacity_kwh * 1000 / v_eff * c_rate END AS current_a,
           v_eff
    FROM rated
), sessions AS (
    SELECT DISTINCT session_id, vehicle_id, plug_in, plug_out FROM charge_sessions WHERE plug_out > plug_in
), marked AS (
    SELECT *, coalesce(plug_in > max(plug_out) OVER (PARTITION BY vehicle_id ORDER BY plug_in, plug_out, session_id
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM sessions
), numbered AS (
    SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY vehicle_id ORDER BY plug_in, plug_out, session_id) AS stay FROM marked
), stays AS (
    SELECT vehicle_id, stay, min(plug_in) AS a, max(plug_out) AS b FROM numbered GROUP BY ALL
), hours AS (
    SELECT vehicle_id, a, b, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 microsecond, INTERVAL 1 hour)) AS hour FROM stays
), plugged AS (
    SELECT vehicle_id, hour, sum(epoch_us(least(b, hour + INTERVAL 1 hour)) - epoch_us(greatest(a, hour))) / 3.6e9 AS h FROM hours GROUP BY ALL
)
SELECT fleet_id, hour, count(*) AS vehicles, sum(h) AS plugged_hours, coalesce(sum(current_a * v_eff / 1000 * h), 0) AS flex_kwh
FROM plugged JOIN rating USING (vehicle_id) GROUP BY fleet_id, hour
