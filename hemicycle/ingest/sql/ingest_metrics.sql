SELECT run_id, endpoint, count(*) AS attempts, count(DISTINCT (parent_id, ano, pagina)) AS pages,
    count(*) FILTER (status IS DISTINCT FROM 200) AS errors, count(*) FILTER (status = 429) AS throttled,
    errors / attempts AS error_rate, coalesce(sum(strlen(body)) FILTER (status = 200), 0)::BIGINT AS body_bytes,
    avg(latency_ms) AS latency_mean,
    list(latency_ms ORDER BY latency_ms NULLS LAST)[(95 * count(latency_ms) + 99) // 100] AS latency_p95
FROM api_responses GROUP BY run_id, endpoint
