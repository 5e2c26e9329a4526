SELECT log_offset, log_time, hex(key) AS key_hex, hex(value) AS value_hex FROM raw_messages
