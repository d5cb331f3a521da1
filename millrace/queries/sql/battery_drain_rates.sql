WITH points AS (
    SELECT DISTINCT ON (id, "timestamp") id, "timestamp" AS taken_at, battery_voltage AS volts FROM readings
    WHERE id IS NOT NULL AND volts > 0 AND volts < 100
      AND taken_at BETWEEN msg_ts - INTERVAL 7 DAYS AND msg_ts + INTERVAL 7 DAYS
    ORDER BY log_order DESC, item_index DESC
),
rises AS (SELECT *, volts - lag(volts) OVER (PARTITION BY id ORDER BY taken_at) AS rise FROM points),
used AS (
    SELECT *, (epoch_us(taken_at) - epoch_us(max(taken_at) OVER device)) / 86400e6 AS days FROM rises
    WINDOW device AS (PARTITION BY id)
    QUALIFY taken_at >= max(taken_at) FILTER (rise IS NULL OR rise > 0.5) OVER device
)
SELECT id, count(*) AS readings, min(taken_at) AS first_at, max(taken_at) AS last_at,
       if(abs(regr_slope(volts, days)) < 1e-9, 0, regr_slope(volts, days)) AS volts_per_day,
       regr_intercept(volts, days) AS fitted_voltage
FROM used GROUP BY id HAVING count(*) >= 3 AND last_at >= first_at + INTERVAL 1 HOUR
