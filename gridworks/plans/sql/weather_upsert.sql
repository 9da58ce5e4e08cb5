WITH wx AS (
    SELECT market, obs_hour, temp_c, load_mw, received_at FROM (
        SELECT *, row_number() OVER (PARTITION BY market, obs_hour ORDER BY received_at DESC) AS wrn FROM market_weather)
    WHERE wrn = 1
)
SELECT market, obs_hour, temp_c, load_mw, received_at FROM wx
