WITH history AS (
    SELECT *, lead(seq) OVER by_arrival IS NULL AS survives,
        row_number() OVER by_arrival > 1
            AND valor_liquido IS DISTINCT FROM lag(valor_liquido) OVER by_arrival AS revised
    FROM (SELECT DISTINCT * FROM expense_deliveries)
    WINDOW by_arrival AS (PARTITION BY id_deputado, cod_documento ORDER BY seq)
)
SELECT id_deputado, cod_documento, count(*) AS versions, min(ingest_ts) AS first_ingest_ts,
    max(ingest_ts) AS last_ingest_ts, max(source_url) FILTER (survives) AS source_url,
    count(*) FILTER (revised) AS revisions,
    coalesce(max(ingest_ts) FILTER (survives) < max(ingest_ts), false) AS out_of_order
FROM history GROUP BY id_deputado, cod_documento
