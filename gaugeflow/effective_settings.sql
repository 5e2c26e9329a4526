-- Of settings that take effect together, the one saved last.
SELECT * FROM device_settings
QUALIFY setting_id = max(setting_id) OVER (PARTITION BY device_id, valid_from)
