SELECT tipo_despesa,
    (row_number() OVER (PARTITION BY tipo_despesa ORDER BY valor_liquido DESC, seq))::INTEGER AS rank,
    id_deputado, cod_documento, nome, sigla_partido, sigla_uf, valor_liquido, nome_fornecedor, cnpj_fornecedor,
    data_documento
FROM expenses LEFT JOIN members USING (id_deputado)
WHERE tipo_despesa IS NOT NULL AND valor_liquido IS NOT NULL
QUALIFY rank <= 10
