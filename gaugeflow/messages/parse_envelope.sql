-- uses: raw_envelopes
SELECT log_offset, is_object, device_id, time_text FROM raw_envelopes
