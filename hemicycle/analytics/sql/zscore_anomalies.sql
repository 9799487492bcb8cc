SELECT id_deputado, cod_documento, nome, sigla_partido, sigla_uf, tipo_despesa, valor_liquido,
    avg(valor_liquido) OVER peers AS media_grupo, stddev_samp(valor_liquido) OVER peers AS desvio_grupo,
    (valor_liquido - media_grupo) / nullif(desvio_grupo, 0) AS zscore,
    nome_fornecedor, cnpj_fornecedor, data_documento
FROM expenses JOIN members USING (id_deputado)
WHERE tipo_despesa IS NOT NULL AND sigla_uf IS NOT NULL AND valor_liquido IS NOT NULL
WINDOW peers AS (PARTITION BY tipo_despesa, sigla_uf)
QUALIFY abs(zscore) > 3
