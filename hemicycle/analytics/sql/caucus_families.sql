WITH RECURSIVE links AS (
    SELECT unnest([id_frente_a, id_frente_b]) AS here, unnest([id_frente_b, id_frente_a]) AS there
    FROM result_of(analytics.group_overlap)
    WHERE n_comuns >= 2 AND 10 * n_comuns >= 3 * (n_a + n_b - n_comuns)
),
reached AS (
    SELECT id_frente, id_frente AS relative_id FROM memberships
    UNION
    SELECT id_frente, there FROM reached JOIN links ON here = relative_id
),
assigned AS (SELECT id_frente, min(relative_id) AS id_familia FROM reached GROUP BY ALL)
SELECT id_frente, id_familia, n_frentes, n_deputados
FROM assigned JOIN (
    SELECT id_familia, count(DISTINCT id_frente) AS n_frentes, count(DISTINCT id_deputado) AS n_deputados
    FROM assigned JOIN memberships USING (id_frente) GROUP BY ALL
) USING (id_familia)
