-- uses: points
SELECT *, 0.6745 * (value - median_value) / mad AS score
FROM (
    SELECT *, median(abs(value - median_value)) OVER (PARTITION BY device_id, variable_id) AS mad
    FROM (SELECT *, median(value) OVER series AS median_value FROM points
          WINDOW series AS (PARTITION BY device_id, variable_id)
          QUALIFY count(*) OVER series >= 20)
)
WHERE mad > 0 AND abs(score) > 3.5
