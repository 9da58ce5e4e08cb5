WITH l AS (
    SELECT recorder_id, file_name, line_no,
           regexp_replace(replace(replace(replace(CAST(line AS VARCHAR), '\x0D', ' '), '\x0A', ' '), '\x09', ' '),
                          '^\s+|\s+$', '', 'g') AS text
    FROM grid_freq_lines
), lastno AS (
    SELECT file_name, max(line_no) AS last_no FROM grid_freq_lines GROUP BY file_name
), c AS (
    SELECT l.*, l.line_no <= 2 OR l.line_no = n.last_no AS framing, strpos(l.text, ';') > 0 AS has_sep,
           string_split(l.text, ';') AS f
    FROM l JOIN lastno n USING (file_name)
), p AS (
    SELECT *, CASE WHEN has_sep AND regexp_full_match(trim(f[1]), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(trim(f[1]), '%Y-%m-%d %H:%M:%S') END AS ts,
           trim(coalesce(f[2], '')) AS vt
    FROM c
), q AS (
    SELECT *, CASE WHEN framing THEN NULL WHEN text = '' THEN 'blank' WHEN ts IS NULL THEN 'bad_time'
                   WHEN NOT (vt = '' OR regexp_full_match(vt, '[+-]?([0-9]+(,[0-9]*)?|,[0-9]+)')) THEN 'bad_value' END AS reason
    FROM p
), data AS (
    SELECT recorder_id, ts, line_no, file_name,
           (CASE WHEN regexp_full_match(vt, '[+-]?([0-9]+(,[0-9]*)?|,[0-9]+)') THEN CAST(replace(vt, ',', '.') AS DOUBLE) END - 50.0) * 1000.0 AS deviation_mhz
    FROM q WHERE NOT framing AND ts IS NOT NULL AND text <> ''
), archive AS (
    SELECT recorder_id, ts, deviation_mhz, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month FROM (
        SELECT *, row_number() OVER (PARTITION BY recorder_id, ts ORDER BY line_no, file_name) AS rn FROM data)
    WHERE rn = 1
), hz AS (
    SELECT recorder_id, ts, year, month, round(deviation_mhz, 1) / 1000.0 + 50.0 AS f FROM archive
), means AS (
    SELECT recorder_id, year, month, avg(f) AS m FROM hz GROUP BY ALL
), imputed AS (
    SELECT h.recorder_id, h.ts, h.year, h.month, coalesce(h.f, m.m) AS frequency_hz, h.f IS NULL AND m.m IS NOT NULL AS imputed
    FROM hz h JOIN means m USING (recorder_id, year, month)
), s AS (
    SELECT recorder_id, year, month, ts, frequency_hz AS x,
           row_number() OVER (PARTITION BY recorder_id, year, month ORDER BY ts) - 1 AS pos
    FROM imputed WHERE frequency_hz IS NOT NULL
), st AS (
    SELECT recorder_id, year, month, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
    FROM s GROUP BY ALL
), centred AS (
    SELECT s.recorder_id, s.year, s.month, s.pos, s.x - st.mean AS d FROM s JOIN st USING (recorder_id, year, month)
), pairs AS MATERIALIZED (
    SELECT c.recorder_id, c.year, c.month, c.pos + k AS bpos, k AS lag, c.d
    FROM centred c, range(1, 501) r(k)
), num AS (
    SELECT p.recorder_id, p.year, p.month, p.lag, sum(p.d * b.d) AS sk
    FROM pairs p JOIN centred b ON b.recorder_id = p.recorder_id AND b.year = p.year AND b.month = p.month AND b.pos = p.bpos
    GROUP BY ALL
), denom AS (
    SELECT recorder_id, year, month, sum(d * d) AS s0 FROM centred GROUP BY ALL
), acf AS (
    SELECT n.recorder_id, n.year, n.month, n.lag, CASE WHEN st.max > st.min THEN n.sk / d.s0 END AS r, st.n
    FROM num n JOIN denom d USING (recorder_id, year, month) JOIN st USING (recorder_id, year, month)
    WHERE n.lag <= least(500, st.n - 1)
), banded AS (
    SELECT *, 1.96 * sqrt((1 + 2 * coalesce(sum(r * r) OVER (PARTITION BY recorder_id, year, month ORDER BY lag
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) AS band
    FROM acf
), peaks AS (
    SELECT recorder_id, year, month, lag,
           r > lag(r) OVER w AND r > lead(r) OVER w AND r > band AND lag >= 2 AND lag <= least(500, n - 1) - 1 AS peak
    FROM banded WINDOW w AS (PARTITION BY recorder_id, year, month ORDER BY lag)
), found AS (
    SELECT recorder_id, year, month, min(lag) FILTER (WHERE peak) AS period FROM peaks GROUP BY ALL
)
SELECT st.recorder_id, st.year, st.month, st.n, st.mean, st.std, st.min, st.q25, st.q50, st.q75, st.max,
       f.period IS NOT NULL AS is_seasonal, CAST(coalesce(f.period, 0) AS INTEGER) AS period
FROM st LEFT JOIN found f USING (recorder_id, year, month)
