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
), wx AS (
    SELECT market, obs_hour, temp_c, load_mw, received_at FROM (
        SELECT *, row_number() OVER (PARTITION BY market, obs_hour ORDER BY received_at DESC) AS wrn FROM market_weather)
    WHERE wrn = 1
), hourly AS (
    SELECT market, date_trunc('hour', ts) AS ts, avg(price_eur_mwh) AS price
    FROM ingest WHERE price_eur_mwh IS NOT NULL GROUP BY ALL
), hb AS (
    SELECT market, min(ts) AS f, max(ts) AS l FROM hourly GROUP BY market
), haxis AS (
    SELECT market, f + to_hours(i) AS ts FROM hb, range(0, CAST((epoch(l) - epoch(f)) // 3600 AS BIGINT) + 1) r(i)
), hrows AS (
    SELECT a.market, a.ts, CAST(hour(a.ts) AS INTEGER) AS hour, h.price, w.load_mw AS load, w.temp_c AS temp
    FROM haxis a LEFT JOIN hourly h USING (market, ts)
    LEFT JOIN wx w ON w.market = a.market AND w.obs_hour = CAST(a.ts AS TIMESTAMP)
), lagged AS (
    SELECT *, lag(price, 1) OVER w AS price_lag1, lag(price, 2) OVER w AS price_lag2, lag(price, 3) OVER w AS price_lag3, lag(price, 24) OVER w AS price_lag24, lag(load, 1) OVER w AS load_lag1, lag(load, 2) OVER w AS load_lag2, lag(load, 3) OVER w AS load_lag3, lag(load, 24) OVER w AS load_lag24, lag(temp, 1) OVER w AS temp_lag1, lag(temp, 2) OVER w AS temp_lag2, lag(temp, 3) OVER w AS temp_lag3, lag(temp, 24) OVER w AS temp_lag24
    FROM hrows WINDOW w AS (PARTITION BY market ORDER BY ts)
), complete AS (
    SELECT * FROM lagged WHERE price IS NOT NULL AND load IS NOT NULL AND temp IS NOT NULL AND price_lag1 IS NOT NULL AND price_lag2 IS NOT NULL AND price_lag3 IS NOT NULL AND price_lag24 IS NOT NULL AND load_lag1 IS NOT NULL AND load_lag2 IS NOT NULL AND load_lag3 IS NOT NULL AND load_lag24 IS NOT NULL AND temp_lag1 IS NOT NULL AND temp_lag2 IS NOT NULL AND temp_lag3 IS NOT NULL AND temp_lag24 IS NOT NULL
), features AS (
    SELECT market, ts, hour, price, load, temp, price_lag1, price_lag2, price_lag3, price_lag24, load_lag1, load_lag2, load_lag3, load_lag24, temp_lag1, temp_lag2, temp_lag3, temp_lag24,
           CASE WHEN row_number() OVER (PARTITION BY market ORDER BY ts DESC) <= 24 THEN 'test' ELSE 'train' END AS split
    FROM complete
)
SELECT * FROM features
