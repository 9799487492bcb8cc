WITH receipts AS (
    SELECT *, seq = max(seq) OVER (PARTITION BY id_deputado, cod_documento) AS kept FROM expense_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY id_deputado, cod_documento, num_documento, data_texto, cnpj_fornecedor ORDER BY seq DESC
    ) = 1
)
SELECT id_deputado, cod_documento, count(*) AS receipts, max(valor_liquido) FILTER (kept) AS valor_kept,
    coalesce(sum(valor_liquido) FILTER (NOT kept), 0)::DECIMAL(28, 2) AS valor_lost
FROM receipts GROUP BY ALL HAVING count(*) >= 2
