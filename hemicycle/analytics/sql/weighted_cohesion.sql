SELECT group_kind, group_id, count(*) AS qtd_votacoes, sum(sim + nao)::BIGINT AS votos,
    sum(greatest(sim, nao)) / sum(sim + nao) AS alinhamento_ponderado
FROM (
    SELECT 'partido' AS group_kind, sigla_partido AS group_id, sim, nao FROM result_of(analytics.ballot_cohesion)
    UNION ALL
    SELECT 'frente', id_frente::VARCHAR, sim, nao FROM caucus_tallies
)
GROUP BY ALL
