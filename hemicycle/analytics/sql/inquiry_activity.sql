WITH hosted AS (
    SELECT DISTINCT id_evento, data_hora_inicio, host.id AS host_id
    FROM (SELECT id_evento, data_hora_inicio, unnest(hosts) AS host FROM sittings)
)
SELECT id_orgao, nome_orgao, count(host_id) AS qtd_eventos, min(data_hora_inicio) AS primeiro_evento,
    max(data_hora_inicio) AS ultimo_evento,
    count(*) FILTER (data_hora_inicio::DATE - data_inicio > 180) AS eventos_apos_prazo,
    (SELECT count(DISTINCT id_deputado) FROM hosted JOIN attendance USING (id_evento) WHERE host_id = id_orgao)
        AS qtd_deputados
FROM result_of(analytics.inquiry_audit) LEFT JOIN hosted ON host_id = id_orgao
GROUP BY id_orgao, nome_orgao
