WITH both_ways AS (
    SELECT ano, valor_liquido, unnest([true, false]) AS is_then,
        unnest([h.sigla_partido, m.sigla_partido]) AS sigla_partido
    FROM expenses e
    LEFT JOIN members m ON m.id_deputado = e.id_deputado
    LEFT JOIN result_of(history.scd2_history) h
        ON h.id_deputado = e.id_deputado AND h.valid_from <= e.data_documento
        AND e.data_documento < coalesce(h.valid_to, TIMESTAMP 'infinity')
)
SELECT ano, sigla_partido, count(*) FILTER (is_then) AS qtd_then,
    coalesce(sum(valor_liquido) FILTER (is_then), 0)::DECIMAL(28, 2) AS total_then,
    count(*) FILTER (NOT is_then) AS qtd_now,
    coalesce(sum(valor_liquido) FILTER (NOT is_then), 0)::DECIMAL(28, 2) AS total_now
FROM both_ways GROUP BY ALL
