SELECT id_frente, avg(greatest(sim, nao) / (sim + nao)) AS alinhamento_medio, count(*) AS qtd_votacoes, nome_frente
FROM caucus_tallies LEFT JOIN caucuses USING (id_frente) GROUP BY ALL
