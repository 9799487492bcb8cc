SELECT row_number() OVER (ORDER BY hhi, id_frente) AS posicao, *
FROM (
    SELECT id_frente, nome_frente, n_membros, n_partidos, round(hhi::DECIMAL(18, 13), 4)::DOUBLE AS hhi
    FROM result_of(analytics.concentration_hhi)
)
QUALIFY posicao <= 10
