WITH counted AS (
    SELECT count(id) AS id, count(device_name) AS device_name, count("timestamp") AS "timestamp",
           count(manufacturer) AS manufacturer, count(model) AS model, count(description) AS description,
           count(location) AS location, count(battery_voltage) FILTER (NOT quoted) AS battery_voltage,
           count(battery_voltage) FILTER (quoted) AS quoted_voltages
    FROM (SELECT *, json_type(object, '$.battery_voltage') = 'VARCHAR' AS quoted FROM after_images WHERE id IS NOT NULL)
)
SELECT column_name, kept, 0::BIGINT AS changed, 0::BIGINT AS emptied,
       if(column_name = 'battery_voltage', quoted_voltages, 0) AS filled
FROM counted UNPIVOT (
    kept FOR column_name IN (id, device_name, "timestamp", manufacturer, model, description, location, battery_voltage)
)
