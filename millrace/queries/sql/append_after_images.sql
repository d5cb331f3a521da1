SELECT partition_no, msg_offset, msg_ts, image.* FROM after_images
