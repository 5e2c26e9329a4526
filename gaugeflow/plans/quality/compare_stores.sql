-- uses: document_fields
WITH lake AS (
    SELECT {'device': device_id, 'variable': variable_id, 'day': event_time::DATE} AS k,
           count(*) AS n
    FROM telemetry GROUP BY ALL
), indexed AS (
    SELECT {'device': device_id, 'variable': variable_id, 'day': event_time::DATE} AS k,
           count(*) AS n
    FROM document_fields GROUP BY ALL
)
SELECT k.device AS device_id, k.variable AS variable_id, k.day AS event_date, lake_rows, index_rows,
       lake_rows - index_rows AS difference,
       CASE WHEN index_rows = 0 THEN 'lake_only' WHEN lake_rows = 0 THEN 'index_only'
            WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS verdict
FROM (
    SELECT coalesce(lake.k, indexed.k) AS k, coalesce(lake.n, 0) AS lake_rows,
           coalesce(indexed.n, 0) AS index_rows
    FROM lake FULL JOIN indexed ON lake.k IS NOT DISTINCT FROM indexed.k
)
