SELECT unnest(['table', 'topic']) AS sink, id, count(*) AS row_count, count(battery_voltage) AS with_voltage,
       date_trunc('millisecond', max("timestamp")) AS newest
FROM pairs GROUP BY id
