WITH seats AS (
    SELECT id_frente, id_deputado, count(id_deputado) OVER (PARTITION BY id_frente) AS n FROM memberships
)
SELECT a.id_frente AS id_frente_a, b.id_frente AS id_frente_b, a.n AS n_a, b.n AS n_b, count(*) AS n_comuns,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM seats a JOIN seats b ON a.id_deputado = b.id_deputado AND a.id_frente < b.id_frente
GROUP BY 1, 2, 3, 4
