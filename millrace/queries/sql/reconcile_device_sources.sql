WITH registered AS (
    FROM registrations WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_order DESC) = 1
)
SELECT coalesce(r.id, d.id) AS id,
       CASE WHEN d.id IS NULL THEN 'only_registered' WHEN r.id IS NULL THEN 'only_stored' ELSE 'differs' END AS verdict,
       CASE WHEN verdict = 'differs' THEN concat_ws(',',
           if(r.device_name IS DISTINCT FROM d.device_name, 'device_name', NULL),
           if(r.manufacturer IS DISTINCT FROM d.manufacturer, 'manufacturer', NULL),
           if(r.model IS DISTINCT FROM d.model, 'model', NULL),
           if(r.description IS DISTINCT FROM d.description, 'description', NULL),
           if(r.location IS DISTINCT FROM d.location, 'location', NULL)) END AS differing
FROM registered r FULL JOIN current_devices d ON d.id = r.id
WHERE differing IS DISTINCT FROM ''
