SELECT delivery, count(*) AS linhas, count(DISTINCT record ->> 'codDocumento') AS documentos,
    count(record ->> 'codLote') AS com_lote, sum((record ->> 'parcela')::BIGINT)::BIGINT AS soma_parcela
FROM landed WHERE endpoint = 'deputado_despesas' AND record IS NOT NULL GROUP BY delivery
