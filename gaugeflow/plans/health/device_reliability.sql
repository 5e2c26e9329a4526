-- uses: status_reports
SELECT device_id, sum(if(status IN ('running', 'idle'), held, 0)) AS up_hours,
       sum(if(status = 'error', held, 0)) AS error_hours,
       sum(if(status IN ('running', 'idle', 'error'), 0, held)) AS other_hours,
       count(*) FILTER (status = 'error' AND previous_status IS DISTINCT FROM 'error') AS failures,
       up_hours / nullif(failures, 0) AS mtbf_hours, error_hours / nullif(failures, 0) AS mttr_hours
FROM (
    SELECT *, least(3, coalesce(epoch_us(next_time) - epoch_us(event_time), 0) / 3.6e9) AS held
    FROM status_reports
)
GROUP BY device_id
