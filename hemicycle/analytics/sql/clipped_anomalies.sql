WITH RECURSIVE tested AS (
    SELECT id_deputado, cod_documento, tipo_despesa, sigla_uf, valor_liquido, 0 AS round_no, 0::DOUBLE AS zscore
    FROM expenses JOIN members USING (id_deputado)
    WHERE tipo_despesa IS NOT NULL AND sigla_uf IS NOT NULL AND valor_liquido IS NOT NULL
    UNION ALL
    SELECT id_deputado, cod_documento, tipo_despesa, sigla_uf, valor_liquido, round_no + 1,
        (valor_liquido - avg(valor_liquido) OVER (PARTITION BY tipo_despesa, sigla_uf))
            / nullif(stddev_samp(valor_liquido) OVER (PARTITION BY tipo_despesa, sigla_uf), 0)
    FROM tested WHERE abs(zscore) <= 3 AND round_no < 5
)
SELECT * FROM tested WHERE abs(zscore) > 3
