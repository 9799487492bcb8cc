SELECT row_number() OVER (ORDER BY zscore DESC, id_deputado NULLS LAST, cod_documento NULLS LAST) AS posicao, *
FROM (
    SELECT id_deputado, cod_documento, nome, sigla_uf, tipo_despesa, valor_liquido AS valor, round(zscore, 1) AS zscore
    FROM result_of(analytics.zscore_anomalies)
)
QUALIFY posicao <= 10
