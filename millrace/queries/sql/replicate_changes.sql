SELECT image.* FROM after_images WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_order DESC) = 1
