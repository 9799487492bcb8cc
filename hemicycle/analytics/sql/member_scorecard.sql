WITH flagged AS MATERIALIZED (SELECT id_deputado FROM result_of(analytics.zscore_anomalies))
SELECT id_deputado, nome, sigla_partido, sigla_uf,
    (SELECT count(*) FROM memberships t WHERE t.id_deputado = m.id_deputado) AS n_frentes,
    (SELECT count(*) FROM attendance t WHERE t.id_deputado = m.id_deputado) AS n_presencas,
    (SELECT count(*) FROM votes t WHERE t.id_deputado = m.id_deputado) AS n_votos,
    (SELECT count(*) FROM expenses t WHERE t.id_deputado = m.id_deputado) AS n_despesas,
    (SELECT coalesce(sum(valor_liquido), 0) FROM expenses t WHERE t.id_deputado = m.id_deputado)::DECIMAL(28, 2)
        AS valor_total,
    (SELECT count(*) FROM flagged t WHERE t.id_deputado = m.id_deputado) AS n_anomalias
FROM members m WHERE id_deputado IS NOT NULL
