SELECT regexp_replace(cnpj_fornecedor, '[^0-9]', '', 'g') AS tax_key, num_documento,
    data_documento::DATE AS data_documento, count(*) AS qtd_despesas,
    count(DISTINCT id_deputado) > 1 AS varios_deputados, sum(valor_liquido)::DECIMAL(28, 2) AS valor_total,
    (valor_total - max(valor_liquido))::DECIMAL(28, 2) AS valor_repetido
FROM expenses
WHERE valor_liquido > 0 AND regexp_matches(tax_key, '[1-9]') AND regexp_matches(num_documento, '[1-9]')
    AND data_documento IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
