-- Adding up, for every seat, the seats of its party gives the sum of the squared party sizes.
SELECT id_frente, nome_frente, count(*) AS n_membros, count(DISTINCT sigla_partido) AS n_partidos,
    count(DISTINCT [sigla_uf]) AS n_ufs, sum(party_seats)::DOUBLE / (count(*) * count(*)) AS hhi
FROM (
    SELECT *, count(*) OVER (PARTITION BY id_frente, sigla_partido) AS party_seats
    FROM result_of(analytics.membership_atlas)
)
GROUP BY id_frente, nome_frente
