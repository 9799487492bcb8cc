SELECT 'frente_membros' AS endpoint, seq AS parent_seq, id::VARCHAR AS parent_id, NULL::INTEGER AS ano,
    '/frentes/' || id || '/membros' AS path, NULL::VARCHAR AS params
FROM frentes WHERE id IS NOT NULL
UNION ALL
SELECT 'evento_deputados', seq, id::VARCHAR, NULL, '/eventos/' || id || '/deputados', NULL
FROM eventos WHERE id IS NOT NULL
UNION ALL
SELECT 'votacao_votos', seq, id, NULL, '/votacoes/' || id || '/votos', NULL
FROM votacoes WHERE id IS NOT NULL AND contains(descricao, 'Total:')
UNION ALL
SELECT 'deputado_despesas', seq, id::VARCHAR, ano, '/deputados/' || id || '/despesas',
    'itens=100&ordem=DESC&ordenarPor=ano&ano=' || ano
FROM (SELECT seq, id, unnest([2023, 2024, 2025, 2026]) AS ano FROM deputados) WHERE id IS NOT NULL
