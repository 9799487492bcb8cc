SELECT row_number() OVER (ORDER BY alinhamento DESC, id_frente) AS posicao, *
FROM (
    SELECT id_frente, nome_frente, round(alinhamento_medio::DECIMAL(18, 13), 3)::DOUBLE AS alinhamento, qtd_votacoes
    FROM result_of(analytics.caucus_cohesion) WHERE qtd_votacoes >= 5
)
QUALIFY posicao <= 10
