WITH amounts AS (
    SELECT id_deputado, cod_documento, tipo_despesa, sigla_uf, valor_liquido
    FROM expenses LEFT JOIN members USING (id_deputado) WHERE valor_liquido IS NOT NULL
),
peers AS (
    SELECT tipo_despesa, sigla_uf, count(*) AS n_grupo, avg(valor_liquido) AS mean,
        nullif(stddev_samp(valor_liquido), 0) AS deviation
    FROM amounts GROUP BY ALL
)
SELECT amounts.*, n_grupo, CASE WHEN n_grupo >= 30 THEN (valor_liquido - mean) / deviation END AS zscore,
    coalesce(abs(zscore) > 3, false) AS by_zscore,
    (tipo_despesa = 'ABASTECIMENTO DE VEÍCULOS' AND valor_liquido > 800
        OR tipo_despesa = 'REFEIÇÕES EM SERVIÇO' AND valor_liquido > 300) IS TRUE AS by_ceiling
FROM amounts LEFT JOIN peers USING (tipo_despesa, sigla_uf)
WHERE by_zscore OR by_ceiling
