SELECT 'partidos' AS tabela, (SELECT count(*) FROM partidos) AS bronze_rows, count(*) AS silver_rows,
    count(*) FILTER (id_partido IS NULL) AS null_key_rows FROM parties
UNION ALL SELECT 'deputados', (SELECT count(*) FROM deputados), count(*),
    count(*) FILTER (id_deputado IS NULL) FROM members
UNION ALL SELECT 'frentes', (SELECT count(*) FROM frentes), count(*),
    count(*) FILTER (id_frente IS NULL) FROM caucuses
UNION ALL SELECT 'frente_membros', (SELECT count(*) FROM frente_membros), count(*),
    count(*) FILTER (id_frente IS NULL OR id_deputado IS NULL) FROM memberships
UNION ALL SELECT 'orgaos', (SELECT count(*) FROM orgaos), count(*),
    count(*) FILTER (id_orgao IS NULL) FROM bodies
UNION ALL SELECT 'eventos', (SELECT count(*) FROM eventos), count(*),
    count(*) FILTER (id_evento IS NULL) FROM sittings
UNION ALL SELECT 'evento_deputados', (SELECT count(*) FROM evento_deputados), count(*),
    count(*) FILTER (id_evento IS NULL OR id_deputado IS NULL) FROM attendance
UNION ALL SELECT 'votacoes', (SELECT count(*) FROM votacoes), count(*),
    count(*) FILTER (id_votacao IS NULL) FROM ballots
UNION ALL SELECT 'votacao_votos', (SELECT count(*) FROM votacao_votos), count(*),
    count(*) FILTER (id_votacao IS NULL OR id_deputado IS NULL) FROM votes
UNION ALL SELECT 'deputado_despesas', (SELECT count(*) FROM deputado_despesas), count(*),
    count(*) FILTER (id_deputado IS NULL OR cod_documento IS NULL) FROM expenses
