SELECT cnpj_fornecedor, nome_fornecedor, coalesce(sum(valor_liquido), 0)::DECIMAL(28, 2) AS valor_total,
    count(cod_documento) AS qtd_documentos, count(DISTINCT id_deputado) AS qtd_deputados
FROM expenses GROUP BY ALL
ORDER BY valor_total DESC, cnpj_fornecedor NULLS LAST, nome_fornecedor NULLS LAST LIMIT 100
