WITH codes AS (
    SELECT (record ->> 'cod')::BIGINT AS cod, record ->> 'nome' AS nome,
        regexp_replace(ltrim(rtrim(upper(strip_accents(nome)), '. '), ' '), ' +', ' ', 'g') AS label
    FROM landed WHERE endpoint = 'tipos_despesa' AND cod IS NOT NULL AND nome IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY cod, seq) = 1
)
SELECT cod, coalesce(nome, e.tipo_despesa) AS tipo_despesa, count(DISTINCT e.tipo_despesa) AS spellings,
    count(*) AS qtd, coalesce(sum(valor_liquido), 0)::DECIMAL(28, 2) AS total
FROM expenses e LEFT JOIN codes
    ON label = regexp_replace(ltrim(rtrim(upper(strip_accents(e.tipo_despesa)), '. '), ' '), ' +', ' ', 'g')
GROUP BY 1, 2
