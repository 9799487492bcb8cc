-- The attempt at which the fetch of each page stops.
WITH tries AS (
    SELECT *, (row_number() OVER page)::INTEGER AS attempts,
        status IS NULL OR status IN (429, 500, 502, 503, 504) AS retryable,
        count(*) FILTER (status NOT IN (429, 500, 502, 503, 504))
            OVER (page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS final_before
    FROM api_responses WINDOW page AS (PARTITION BY run_id, endpoint, parent_id, ano, pagina ORDER BY seq)
)
SELECT *,
    CASE WHEN status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN 'ok'
        WHEN status = 200 THEN 'bad_body' WHEN NOT retryable THEN 'refused'
        WHEN attempts = 3 THEN 'exhausted' ELSE 'unfinished' END AS outcome,
    sum(CASE WHEN retryable THEN pow(1.5, attempts - 1) ELSE 0 END) OVER page AS wait_seconds
FROM tries WHERE attempts <= 3 AND final_before = 0
WINDOW page AS (PARTITION BY run_id, endpoint, parent_id, ano, pagina)
QUALIFY attempts = max(attempts) OVER page
