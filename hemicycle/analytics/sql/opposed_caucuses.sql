WITH sides AS (SELECT id_votacao, id_frente, sim > nao AS for_yes FROM caucus_tallies WHERE sim <> nao)
SELECT id_frente_a, id_frente_b, n_comuns, count(*) AS qtd_votacoes,
    count(*) FILTER (a.for_yes <> b.for_yes) AS qtd_opostas
FROM result_of(analytics.group_overlap)
JOIN sides a ON a.id_frente = id_frente_a
JOIN sides b ON b.id_frente = id_frente_b AND b.id_votacao = a.id_votacao
GROUP BY ALL HAVING qtd_votacoes >= 5 AND 2 * qtd_opostas > qtd_votacoes
