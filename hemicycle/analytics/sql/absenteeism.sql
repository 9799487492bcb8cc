SELECT id_deputado, nome, sigla_partido, sigla_uf, n_votou, roll_calls - n_votou AS n_ausencias,
    (roll_calls - n_votou) / nullif(roll_calls, 0) AS taxa_ausencia,
    (listed - n_votou) / nullif(listed, 0) AS taxa_ausencia_geral
FROM (
    SELECT *, (SELECT count(DISTINCT id_votacao) FROM votes v WHERE v.id_deputado = m.id_deputado) AS n_votou,
        (SELECT count(DISTINCT _parent_id) FROM votacao_votos) AS roll_calls,
        (SELECT count(DISTINCT id) FROM votacoes) AS listed
    FROM members m
)
