WITH loads AS (
    SELECT *, coalesce(ingest_ts < TIMESTAMP '2025-01-01', false) AS is_first,
        (ano, mes, tipo_despesa, tipo_documento, num_documento, data_documento, valor_documento, valor_liquido,
            valor_glosa, nome_fornecedor, cnpj_fornecedor, url_documento) AS payload
    FROM expense_deliveries
    QUALIFY row_number() OVER (PARTITION BY id_deputado, cod_documento, is_first ORDER BY seq DESC) = 1
)
SELECT id_deputado, cod_documento, ano, mes, valor_liquido, valor_glosa,
    CASE WHEN is_first THEN 'kept' WHEN count(*) OVER same = 1 THEN 'inserted'
        WHEN count(DISTINCT payload) OVER same = 2 THEN 'updated' ELSE 'unchanged' END AS action
FROM loads WINDOW same AS (PARTITION BY id_deputado, cod_documento)
QUALIFY is_first = min(is_first) OVER same
