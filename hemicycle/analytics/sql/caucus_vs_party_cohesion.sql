SELECT id_frente, count(*) AS qtd_votacoes, avg(own) AS alinhamento_frente, avg(of_parties) AS alinhamento_partidos
FROM (
    SELECT s.id_frente, greatest(count(*) FILTER (is_yes), count(*) FILTER (NOT is_yes)) / count(*) AS own,
        avg(p.alinhamento) AS of_parties
    FROM counted_votes v
    JOIN memberships s USING (id_deputado)
    LEFT JOIN result_of(analytics.ballot_cohesion) p
        ON p.id_votacao = v.id_votacao AND p.sigla_partido = v.sigla_partido
    GROUP BY s.id_frente, v.id_votacao HAVING count(*) >= 2
)
WHERE of_parties IS NOT NULL GROUP BY ALL
