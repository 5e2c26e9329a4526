SELECT * FROM variable_ranges
WHERE isfinite(min_value) AND isfinite(max_value) AND min_value < max_value
