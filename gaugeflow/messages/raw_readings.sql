-- One row per variable of every raw message. wire_time is what remains of the time once published.
-- uses: raw_envelopes, raw_entries
SELECT log_offset, log_time, device_id, time_text, event_time, variable_id, string_val, double_val,
       json_type, date_trunc('millisecond', event_time) AS wire_time
FROM raw_envelopes JOIN raw_entries USING (log_offset)
WHERE is_variable
