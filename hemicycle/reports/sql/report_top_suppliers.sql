SELECT row_number() OVER (ORDER BY valor_total DESC, cnpj_fornecedor NULLS LAST, nome_fornecedor NULLS LAST) AS posicao,
    nome_fornecedor, cnpj_fornecedor, valor_total, qtd_documentos, qtd_deputados
FROM result_of(analytics.supplier_ranking)
QUALIFY posicao <= 10
