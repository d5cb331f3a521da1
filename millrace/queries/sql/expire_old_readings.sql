SELECT tier, id, "timestamp"::DATE AS event_day, count(*) AS readings, count(voltage) AS with_voltage,
       min(voltage) AS min_voltage, avg(voltage) AS mean_voltage, max(voltage) AS max_voltage
FROM (
    SELECT *, if(msg_ts::DATE > max(msg_ts::DATE) OVER () - 7, 'raw', 'summary') AS tier,
           if(isfinite(battery_voltage), battery_voltage, NULL) AS voltage
    FROM readings
)
GROUP BY ALL
