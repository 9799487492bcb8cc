WITH RECURSIVE payments AS (
    SELECT regexp_replace(cnpj_fornecedor, '[^0-9]', '', 'g') AS tax_key, valor_liquido,
        nullif(regexp_replace(trim(upper(nome_fornecedor), ' '), ' +', ' ', 'g'), '') AS name_key
    FROM expenses WHERE regexp_matches(cnpj_fornecedor, '[0-9]')
),
spellings AS (SELECT DISTINCT tax_key, name_key FROM payments),
reached AS (
    SELECT tax_key, tax_key AS alias_key FROM spellings
    UNION
    SELECT r.tax_key, b.tax_key
    FROM reached r JOIN spellings a ON a.tax_key = r.alias_key JOIN spellings b ON b.name_key = a.name_key
)
SELECT tax_key, supplier_key, count(*) OVER same AS n_tax_keys, valor_total,
    (sum(valor_total) OVER same)::DECIMAL(28, 2) AS valor_supplier
FROM (SELECT tax_key, min(alias_key) AS supplier_key FROM reached GROUP BY ALL)
JOIN (
    SELECT tax_key, coalesce(sum(valor_liquido), 0)::DECIMAL(28, 2) AS valor_total FROM payments GROUP BY ALL
) USING (tax_key)
WINDOW same AS (PARTITION BY supplier_key)
