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
), stats AS (
    SELECT market, count(*) AS n, avg(price_eur_mwh) AS m, min(price_eur_mwh) AS lo, max(price_eur_mwh) AS hi
    FROM filled WHERE price_eur_mwh IS NOT NULL GROUP BY market
), centred AS (
    SELECT f.market, f.pos, f.price_eur_mwh - s.m AS d FROM filled f JOIN stats s USING (market)
    WHERE f.price_eur_mwh IS NOT NULL
), denom AS (
    SELECT market, sum(d * d) AS s0 FROM centred GROUP BY market
), lags AS (
    SELECT s.market, k AS lag FROM stats s, range(1, 501) r(k) WHERE k <= s.n - 1
), pairs AS MATERIALIZED (
    SELECT a.market, a.pos + k AS bpos, k AS lag, a.d FROM centred a, range(1, 501) r(k)
), num AS (
    SELECT p.market, p.lag, sum(p.d * b.d) AS s
    FROM pairs p JOIN centred b ON b.market = p.market AND b.pos = p.bpos
    GROUP BY p.market, p.lag
), acf AS (
    SELECT l.market, l.lag, CASE WHEN st.hi > st.lo THEN coalesce(n.s, 0) / d.s0 END AS r, st.n
    FROM lags l JOIN stats st USING (market) JOIN denom d USING (market) LEFT JOIN num n USING (market, lag)
), banded AS (
    SELECT market, lag, r,
           CASE WHEN r IS NOT NULL THEN 1.96 * sqrt((1 + 2 * coalesce(sum(r * r) OVER (PARTITION BY market ORDER BY lag
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
    FROM acf
)
SELECT market, CAST(lag AS INTEGER) AS lag, r, band FROM banded
