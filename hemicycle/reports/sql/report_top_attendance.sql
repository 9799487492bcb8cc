SELECT row_number() OVER (ORDER BY n_presencas DESC, id_deputado) AS posicao, id_deputado, nome, sigla_partido,
    sigla_uf, n_presencas, (2000 * n_presencas + total_eventos) // (2 * total_eventos) / 1000 AS taxa_presenca
FROM result_of(analytics.attendance_rate)
QUALIFY posicao <= 10
