-- uses: document_fields
WITH corpus AS (
    SELECT *, count(*) OVER () AS n, avg(len(tokens)) OVER () AS mean_length
    FROM (SELECT *, regexp_extract_all(lower(string_val), '[\p{L}\p{Nd}]+') AS tokens
          FROM document_fields WHERE variable_id = 'log' AND string_val IS NOT NULL)
), matches AS (
    SELECT doc_id, token, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df
    FROM (SELECT doc_id, unnest(tokens) AS token FROM corpus)
    WHERE token IN ('fan', 'stalled', 'überlastet')
    GROUP BY doc_id, token
)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, doc_id)::INT AS hit_rank, *
FROM (
    SELECT doc_id, device_id, event_time, string_val,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5))
               * tf / (tf + 1.2 * (0.25 + 0.75 * len(tokens) / mean_length))) AS score
    FROM corpus JOIN matches USING (doc_id)
    GROUP BY ALL
)
QUALIFY hit_rank <= 100
