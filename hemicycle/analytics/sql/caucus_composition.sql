SELECT id_frente, sigla_partido, sigla_uf, count(*) AS n_membros,
    count(*) / sum(count(*)) OVER (PARTITION BY id_frente) AS share_frente,
    count(*) / sum(count(*)) OVER (PARTITION BY id_frente, sigla_partido) AS share_partido
FROM memberships GROUP BY id_frente, sigla_partido, sigla_uf
