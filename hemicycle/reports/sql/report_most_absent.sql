SELECT row_number() OVER (ORDER BY n_ausencias DESC, id_deputado NULLS LAST) AS posicao, id_deputado, nome,
    sigla_partido, sigla_uf, n_ausencias, round(a.taxa_ausencia::DECIMAL(18, 13), 3)::DOUBLE AS taxa_ausencia
FROM result_of(analytics.absenteeism) a WHERE n_ausencias > 0
QUALIFY posicao <= 10
