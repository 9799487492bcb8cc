WITH raw (tabela, seq, key, lacks_critical) AS (
    SELECT 'partidos', seq, [id::VARCHAR], sigla IS NULL FROM partidos
    UNION ALL SELECT 'deputados', seq, [id::VARCHAR], siglaPartido IS NULL FROM deputados
    UNION ALL SELECT 'frentes', seq, [id::VARCHAR], titulo IS NULL FROM frentes
    UNION ALL SELECT 'frente_membros', seq, [_parent_id, id]::VARCHAR[], siglaPartido IS NULL FROM frente_membros
    UNION ALL SELECT 'orgaos', seq, [id::VARCHAR], nome IS NULL FROM orgaos
    UNION ALL SELECT 'eventos', seq, [id::VARCHAR], dataHoraInicio IS NULL FROM eventos
    UNION ALL SELECT 'evento_deputados', seq, [_parent_id, id]::VARCHAR[], siglaPartido IS NULL FROM evento_deputados
    UNION ALL SELECT 'votacoes', seq, [id], dataHoraRegistro IS NULL FROM votacoes
    UNION ALL SELECT 'votacao_votos', seq, [_parent_id, deputado_.id::VARCHAR], tipoVoto IS NULL FROM votacao_votos
    UNION ALL SELECT 'deputado_despesas', seq, [_parent_id::VARCHAR, codDocumento], valorLiquido IS NULL
        FROM deputado_despesas
)
SELECT tabela, count(seq) AS linhas, count(DISTINCT key) AS distinct_keys,
    count(DISTINCT key) FILTER (rows_of_key > 1) AS repeated_keys, count(seq) - count(DISTINCT seq) AS exact_repeats,
    count(*) FILTER (list_count(key) < len(key)) AS null_key_rows, count(*) FILTER (lacks_critical) AS null_critical,
    repeated_keys = 0 AS key_unique
FROM result_of(silver.silver_build_all)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY tabela, key) AS rows_of_key FROM raw) USING (tabela)
GROUP BY tabela
