SELECT CASE grouping(manufacturer, model) WHEN 0 THEN 'model' WHEN 1 THEN 'manufacturer' ELSE 'all' END AS level,
       manufacturer, model, count(*) AS devices, avg(battery_voltage) FILTER (isfinite(battery_voltage)) AS mean_voltage
FROM current_devices GROUP BY ROLLUP (manufacturer, model)
