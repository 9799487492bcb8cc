SELECT row_number() OVER (ORDER BY e.engajamento DESC, id_deputado NULLS LAST) AS posicao, id_deputado, nome,
    sigla_partido, sigla_uf, n_presencas, n_votos, round(e.engajamento::DECIMAL(18, 13), 3)::DOUBLE AS engajamento,
    round(e.percentil::DECIMAL(18, 13), 3)::DOUBLE AS percentil
FROM result_of(analytics.engagement_score) e
QUALIFY posicao <= 10
