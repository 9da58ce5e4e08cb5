WITH parsed AS (
    SELECT market, file_name, row_no, time_text, price_text,
           CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
                THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%S%z') END AS ts,
           regexp_replace(price_text, '^\s+|\s+$', '', 'g') AS pt
    FROM spot_price_rows
), typed AS (
    SELECT *, lower(pt) IN ('', 'n/a') AS missing,
           regexp_full_match(pt, '[+-]?([0-9]+(,[0-9]*)?|,[0-9]+)') AS is_number
    FROM parsed
), usable AS (
    SELECT market, ts, file_name, row_no, time_text, price_text,
           CASE WHEN NOT missing AND is_number THEN CAST(replace(pt, ',', '.') AS DOUBLE) END AS price_eur_mwh,
           row_number() OVER (PARTITION BY market, ts ORDER BY file_name, row_no) AS rn
    FROM typed WHERE ts IS NOT NULL AND (missing OR is_number)
), ingest AS (
    SELECT market, ts, price_eur_mwh FROM usable WHERE rn = 1
), fc AS (
    SELECT forecast_id, market, lower(regexp_replace(model, '^\s+|\s+$', '', 'g')) AS model, issued_at, target_ts, predicted
    FROM price_forecasts
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY market, model, target_ts ORDER BY issued_at DESC, forecast_id DESC) AS frn,
           count(*) OVER (PARTITION BY market, model, target_ts) AS submissions
    FROM fc
), latest AS (
    SELECT market, model, target_ts, issued_at, predicted, forecast_id, submissions FROM ranked WHERE frn = 1
), aligned AS (
    SELECT l.market, l.model, l.target_ts AS ts, g.price_eur_mwh AS actual, l.predicted, l.predicted - g.price_eur_mwh AS residual,
           l.issued_at
    FROM latest l JOIN ingest g ON g.market = l.market AND g.ts = l.target_ts
), acc AS (
    SELECT market, model, count(*) AS n, sqrt(avg((predicted - actual) ^ 2)) AS rmse,
           100 * avg(abs(predicted - actual) / abs(actual)) FILTER (WHERE actual <> 0) AS mape,
           100 * avg(abs(predicted - actual) / abs(predicted)) FILTER (WHERE predicted <> 0) AS mape_ref,
           sqrt(avg(((predicted - actual) / actual) ^ 2) FILTER (WHERE actual <> 0)) AS rmspe,
           sum((predicted - actual) ^ 2) AS sse, var_pop(actual) AS var_a, var_pop(predicted) AS var_p,
           stddev_pop(predicted - actual) AS resid_std,
           count(*) FILTER (WHERE actual = 0) AS zero_actuals
    FROM aligned WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY market, model
), report AS (
    SELECT market, model, n, rmse, mape, mape_ref, rmspe,
           CASE WHEN var_a > 0 THEN 1 - sse / (var_a * n) END AS r2,
           CASE WHEN var_p > 0 THEN -(1 - sse / (var_p * n)) END AS neg_r2_ref,
           resid_std, resid_std / sqrt(n) AS se_mean,
           sqrt(resid_std ^ 2 + (resid_std / sqrt(n)) ^ 2) AS se_forecast,
           sqrt(resid_std + (resid_std / sqrt(n)) ^ 2) AS se_forecast_ref, zero_actuals
    FROM acc
)
SELECT * FROM report
