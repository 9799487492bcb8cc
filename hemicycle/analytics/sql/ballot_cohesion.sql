SELECT *, greatest(sim, nao) / total AS alinhamento
FROM (
    SELECT id_votacao, sigla_partido, count(*) FILTER (is_yes) AS sim, count(*) FILTER (NOT is_yes) AS nao,
        count(*) AS total
    FROM counted_votes WHERE sigla_partido IS NOT NULL GROUP BY ALL
)
WHERE total >= 2
