WITH source AS (
    SELECT unnest(['offset', 'date']) AS strategy, unnest([seq, epoch_us(data_registro_voto)]) AS value,
        coalesce(ingest_ts < TIMESTAMP '2025-01-01', false) AS stored
    FROM (SELECT DISTINCT * FROM vote_deliveries)
)
SELECT strategy, count(*) FILTER (stored) AS rows_before,
    count(value) FILTER (mark IS NULL OR value > mark) AS rows_appended, 0::BIGINT AS rows_appended_again,
    rows_before + rows_appended AS rows_after, count(stored) - rows_after AS rows_missed
FROM (SELECT unnest(['offset', 'date']) AS strategy)
LEFT JOIN (SELECT *, max(value) FILTER (stored) OVER (PARTITION BY strategy) AS mark FROM source) USING (strategy)
GROUP BY strategy
