WITH activity AS (
    SELECT id_deputado, nome, sigla_partido, sigla_uf,
        (SELECT count(*) FROM attendance a WHERE a.id_deputado = m.id_deputado) AS n_presencas,
        (SELECT count(*) FROM votes v WHERE v.id_deputado = m.id_deputado) AS n_votos
    FROM members m
),
scaled AS (
    SELECT *, n_presencas - min(n_presencas) OVER () AS p, n_votos - min(n_votos) OVER () AS v,
        greatest(max(n_presencas) OVER () - min(n_presencas) OVER (), 1) AS p_span,
        greatest(max(n_votos) OVER () - min(n_votos) OVER (), 1) AS v_span
    FROM activity
)
SELECT * EXCLUDE (p, v, p_span, v_span), p / p_span AS presencas_norm, v / v_span AS votos_norm,
    (p * v_span + v * p_span) / (2 * p_span * v_span) AS engajamento,
    (rank() OVER by_score + count(*) OVER by_score) / (2 * count(*) OVER ()) AS percentil,
    percent_rank() OVER by_score AS percentil_rank
FROM scaled
WINDOW by_score AS (ORDER BY p * v_span + v * p_span)
