SELECT 'fato_despesa' AS tabela, count(*) AS linhas, count(DISTINCT id_deputado) AS deputados,
    coalesce(sum(valor_liquido), 0)::DECIMAL(28, 2) AS valor_total FROM expenses
UNION ALL SELECT 'fato_voto', count(*), count(DISTINCT id_deputado), NULL FROM votes
UNION ALL SELECT 'fato_presenca', count(*), count(DISTINCT id_deputado), NULL FROM attendance
UNION ALL SELECT 'dim_deputado', count(*), count(DISTINCT id_deputado), NULL FROM members
UNION ALL SELECT 'dim_partido', count(*), NULL, NULL FROM parties
UNION ALL SELECT 'dim_frente', count(*), NULL, NULL FROM caucuses
UNION ALL SELECT 'dim_orgao', count(*), NULL, NULL FROM bodies
UNION ALL SELECT 'dim_evento', count(*), NULL, NULL FROM sittings
