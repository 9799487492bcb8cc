WITH past AS (
    SELECT * FROM vote_deliveries WHERE ingest_ts < TIMESTAMP '2026-06-01'
    QUALIFY row_number() OVER (PARTITION BY id_votacao, id_deputado ORDER BY seq DESC) = 1
)
SELECT v.id_votacao, v.id_deputado, CASE WHEN p.seq IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind,
    p.tipo_voto AS tipo_voto_before, v.tipo_voto AS tipo_voto_now, p.data_registro_voto AS data_before,
    v.data_registro_voto AS data_now
FROM votes v LEFT JOIN past p ON p.id_votacao = v.id_votacao AND p.id_deputado IS NOT DISTINCT FROM v.id_deputado
WHERE p.seq IS NULL OR p.tipo_voto IS DISTINCT FROM v.tipo_voto
    OR p.data_registro_voto IS DISTINCT FROM v.data_registro_voto
