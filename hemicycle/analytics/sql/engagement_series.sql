WITH dated AS (
    SELECT id_deputado, date_trunc('quarter', instant)::DATE AS trimestre, is_vote
    FROM (
        SELECT id_deputado, data_hora_inicio AS instant, false AS is_vote
        FROM attendance JOIN sittings USING (id_evento)
        UNION ALL
        SELECT id_deputado, data_registro_voto, true FROM votes
    ) SEMI JOIN members USING (id_deputado)
    WHERE instant IS NOT NULL
),
activity AS (
    SELECT id_deputado, trimestre, count(*) FILTER (NOT is_vote) AS n_presencas, count(*) FILTER (is_vote) AS n_votos
    FROM (SELECT id_deputado, unnest((SELECT list(DISTINCT trimestre) FROM dated)) AS trimestre FROM members)
    LEFT JOIN dated USING (id_deputado, trimestre)
    GROUP BY ALL
),
scaled AS (
    SELECT *, n_presencas - min(n_presencas) OVER q AS p, n_votos - min(n_votos) OVER q AS v, count(*) OVER q AS n,
        greatest(max(n_presencas) OVER q - min(n_presencas) OVER q, 1) AS p_span,
        greatest(max(n_votos) OVER q - min(n_votos) OVER q, 1) AS v_span
    FROM activity WINDOW q AS (PARTITION BY trimestre)
)
SELECT id_deputado, trimestre, n_presencas, n_votos, (p / p_span + v / v_span) / 2 AS engajamento,
    (rank() OVER by_score + count(*) OVER by_score) / (2 * n) AS percentil
FROM scaled
WINDOW by_score AS (PARTITION BY trimestre ORDER BY p * v_span + v * p_span)
