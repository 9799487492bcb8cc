SELECT strftime(ingest_ts, '%Y-%m') AS load_month, count(*) AS rows_in,
    rows_in - count(*) FILTER (valor_liquido >= 0) AS valor_positivo, rows_in - count(id_deputado) AS tem_deputado,
    rows_in - count(*) FILTER (ano BETWEEN 2023 AND 2026) AS ano_valido, ano_valido > 0 AS failed,
    CASE WHEN failed THEN 0 ELSE count(id_deputado) END AS rows_published
FROM expense_deliveries GROUP BY 1
