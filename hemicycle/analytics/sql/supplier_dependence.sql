WITH payments AS (
    SELECT id_deputado, regexp_replace(cnpj_fornecedor, '[^0-9]', '', 'g') AS tax_key, sum(valor_liquido) AS paid
    FROM expenses WHERE id_deputado IS NOT NULL AND tax_key <> '' GROUP BY ALL HAVING paid > 0
)
SELECT id_deputado, count(*) AS n_fornecedores, sum(paid)::DECIMAL(28, 2) AS valor_total, sum(share * share) AS hhi,
    first(tax_key ORDER BY paid DESC, tax_key) AS maior_fornecedor, max(share) AS share_maior
FROM (SELECT *, paid / sum(paid) OVER (PARTITION BY id_deputado) AS share FROM payments)
GROUP BY id_deputado
