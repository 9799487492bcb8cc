SELECT year(seen_at)::INTEGER AS ano, partido_origem, sigla_partido AS partido_destino, count(*) AS qtd_trocas,
    count(DISTINCT id_deputado) AS qtd_deputados
FROM (
    SELECT *, lag(sigla_partido) OVER (PARTITION BY id_deputado ORDER BY seen_at) AS partido_origem
    FROM member_observations
)
WHERE partido_origem <> sigla_partido GROUP BY ALL
