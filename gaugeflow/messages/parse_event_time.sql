-- uses: raw_envelopes
SELECT log_offset, time_text, event_time FROM raw_envelopes
