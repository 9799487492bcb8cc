WITH first_stored AS (
    SELECT * FROM expense_deliveries WHERE ingest_ts < TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY id_deputado, cod_documento ORDER BY seq DESC) = 1
)
SELECT ano, mes, count(*) AS linhas, coalesce(sum(valor_liquido), 0)::DECIMAL(28, 2) AS total
FROM (
    SELECT ano, mes, valor_liquido FROM first_stored WHERE ano IS DISTINCT FROM 2025
    UNION ALL
    SELECT ano, mes, valor_liquido FROM expenses WHERE ano = 2025
)
GROUP BY ALL
