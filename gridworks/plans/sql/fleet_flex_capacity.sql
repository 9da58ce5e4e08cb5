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
)
SELECT fleet_id, count(*) AS vehicles, count(current_a * v_eff) AS rated,
       coalesce(sum(current_a * v_eff / 1000), 0) AS power_kw, coalesce(sum(capacity_kwh), 0) AS capacity_kwh
FROM rating GROUP BY fleet_id
