WITH judged AS (
    SELECT *, trim(string_val, ' ') AS text,
           try_cast(replace(regexp_extract(text, '^[+-]?[0-9.,]+'), ',', '.') AS DOUBLE) AS number,
           regexp_replace(text, '^[+-]?\d+(\.\d+|,\d\d?)? *', '') AS rest,
           CASE WHEN rest = text THEN NULL
                WHEN rest = '' THEN CASE WHEN text LIKE '%,%' THEN 'decimal_comma' END
                WHEN rest = unit THEN 'unit_suffix'
                WHEN upper(rest) IN ('F', '°F') AND unit = '°C' THEN 'fahrenheit' END AS repair
    FROM telemetry LEFT JOIN variable_ranges USING (variable_id)
)
SELECT device_id, event_time, variable_id, string_val, double_val,
       if(repair = 'fahrenheit', (number - 32) / 1.8, number) AS repaired_value, repair
FROM judged
WHERE repair IS NOT NULL
