SELECT ano, count(*) AS linhas, count(DISTINCT id_deputado) AS deputados,
    coalesce(sum(valor_liquido), 0)::DECIMAL(28, 2) AS valor_total, min(data_documento) AS primeira_data,
    max(data_documento) AS ultima_data
FROM expenses GROUP BY ano
