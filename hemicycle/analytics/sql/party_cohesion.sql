SELECT sigla_partido, avg(alinhamento) AS alinhamento_medio, count(*) AS qtd_votacoes
FROM result_of(analytics.ballot_cohesion) GROUP BY ALL
