-- Each device's setting that takes effect last.
SELECT * FROM device_settings
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY valid_from DESC, setting_id DESC) = 1
