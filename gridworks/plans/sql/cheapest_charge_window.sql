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
), bounds AS (
    SELECT market, min(ts) AS first_ts, max(ts) AS last_ts, avg(price_eur_mwh) AS mean_price FROM ingest GROUP BY market
), axis AS (
    SELECT b.market, b.first_ts + to_seconds(900 * i) AS ts, i AS pos
    FROM bounds b, range(0, CAST((epoch(b.last_ts) - epoch(b.first_ts)) // 900 AS BIGINT) + 1) r(i)
), filled AS (
    SELECT a.market, a.ts, a.pos, coalesce(g.price_eur_mwh, b.mean_price) AS price_eur_mwh,
           g.price_eur_mwh IS NULL AND b.mean_price IS NOT NULL AS imputed
    FROM axis a JOIN bounds b USING (market) LEFT JOIN ingest g USING (market, ts)
), windows AS (
    SELECT market, ts, sum(price_eur_mwh) OVER span AS total, count(price_eur_mwh) OVER span AS n
    FROM filled WINDOW span AS (PARTITION BY market ORDER BY pos ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING)
), ranked AS (
    SELECT *, CAST(ts AS DATE) AS day, avg(total) OVER (PARTITION BY market, CAST(ts AS DATE)) AS mean_total,
           row_number() OVER (PARTITION BY market, CAST(ts AS DATE) ORDER BY round(total, 6), ts) AS rn
    FROM windows WHERE n = 30
)
SELECT market, day, ts AS start_ts, total / 1000 * 10 * 0.25 AS cost_eur, mean_total / 1000 * 10 * 0.25 AS mean_cost_eur
FROM ranked WHERE rn = 1
