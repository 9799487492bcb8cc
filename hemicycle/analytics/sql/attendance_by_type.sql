SELECT id_deputado, descricao_tipo, count(*) AS n_presencas, total_eventos, count(*) / total_eventos AS taxa_presenca
FROM attendance JOIN (
    SELECT id_evento, descricao_tipo, count(id_evento) OVER (PARTITION BY descricao_tipo) AS total_eventos
    FROM sittings
) USING (id_evento)
WHERE id_deputado IS NOT NULL
GROUP BY id_deputado, descricao_tipo, total_eventos
