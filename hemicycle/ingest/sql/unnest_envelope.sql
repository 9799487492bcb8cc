WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.dados') END AS dados
    FROM api_responses WHERE status = 200
),
listed AS (
    SELECT *, CASE json_type(dados) WHEN 'OBJECT' THEN [dados]
        ELSE [item FOR item IN json_extract(dados, '$[*]') IF json_type(item) = 'OBJECT'] END AS items
    FROM pages
)
SELECT seq, record_no::INTEGER AS record_no, endpoint, parent_id, url AS source_url,
    json_extract_string(item, CASE endpoint WHEN 'votacao_votos' THEN '$.deputado_.id'
        WHEN 'deputado_despesas' THEN '$.codDocumento' ELSE '$.id' END) AS record_id,
    item || '' AS record_json
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS record_no FROM listed)
