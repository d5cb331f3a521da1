FROM current_devices
