WITH filed AS (
    SELECT [year, month, day] AS stored_in,
           [year(event_time), month(event_time), day(event_time)]::INT[] AS belongs_in,
           stored_in IS DISTINCT FROM belongs_in AS moves
    FROM telemetry
)
SELECT part[1] AS year, part[2] AS month, part[3] AS day,
       count(*) FILTER (NOT repaired) AS rows_before,
       count(*) FILTER (NOT repaired AND moves) AS moved_out,
       count(*) FILTER (repaired AND moves) AS moved_in,
       count(*) FILTER (repaired) AS rows_after
FROM (SELECT stored_in AS part, moves, false AS repaired FROM filed
      UNION ALL SELECT belongs_in, moves, true FROM filed)
GROUP BY part
