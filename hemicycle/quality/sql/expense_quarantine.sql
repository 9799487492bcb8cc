SELECT seq, id_deputado, cod_documento, ano, data_texto, valor_liquido,
    concat_ws(',',
        CASE WHEN ano IS NULL OR ano NOT BETWEEN 2023 AND 2026 THEN 'ano_valido' END,
        CASE WHEN data_documento IS NULL THEN 'data_valida' END,
        CASE WHEN id_deputado IS NULL THEN 'tem_deputado' END,
        CASE WHEN valor_liquido IS NULL OR valor_liquido < 0 THEN 'valor_positivo' END
    ) AS failed_rules
FROM expenses WHERE failed_rules <> ''
