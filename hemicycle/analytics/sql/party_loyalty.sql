WITH compared AS (
    SELECT *, count(*) FILTER (is_yes) OVER others AS others_yes, count(*) FILTER (NOT is_yes) OVER others AS others_no
    FROM counted_votes WHERE sigla_partido IS NOT NULL
    WINDOW others AS (
        PARTITION BY id_votacao, sigla_partido
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT id_deputado, sigla_partido, count(*) AS n_votos,
    count(*) FILTER (is_yes <> (others_yes > others_no)) AS n_dissidencias, 1 - n_dissidencias / n_votos AS lealdade
FROM compared WHERE id_deputado IS NOT NULL AND others_yes <> others_no
GROUP BY id_deputado, sigla_partido
