WITH pointers (link, value, found) AS (
    SELECT 'frente_membros.id', id_deputado::VARCHAR, id_deputado IN (SELECT id FROM deputados) FROM memberships
    UNION ALL SELECT 'evento_deputados.id', id_deputado, id_deputado IN (SELECT id FROM deputados) FROM attendance
    UNION ALL SELECT 'votacao_votos.deputado_.id', id_deputado, id_deputado IN (SELECT id FROM deputados) FROM votes
    UNION ALL SELECT 'deputado_despesas._parent_id', id_deputado, id_deputado IN (SELECT id FROM deputados)
        FROM expenses
    UNION ALL SELECT 'frente_membros._parent_id', id_frente, id_frente IN (SELECT id FROM frentes) FROM memberships
    UNION ALL SELECT 'evento_deputados._parent_id', id_evento, id_evento IN (SELECT id FROM eventos) FROM attendance
    UNION ALL SELECT 'votacao_votos._parent_id', id_votacao, id_votacao IN (SELECT id FROM votacoes) FROM votes
    UNION ALL SELECT 'deputados.siglaPartido', sigla_partido, sigla_partido IN (SELECT sigla_partido FROM parties)
        FROM members
    UNION ALL SELECT 'eventos.orgaos.id', host.id, host.id IN (SELECT id FROM orgaos)
        FROM (SELECT unnest(hosts) AS host FROM sittings)
),
links (link) AS (
    VALUES ('frente_membros.id'), ('evento_deputados.id'), ('votacao_votos.deputado_.id'),
        ('deputado_despesas._parent_id'), ('frente_membros._parent_id'), ('evento_deputados._parent_id'),
        ('votacao_votos._parent_id'), ('deputados.siglaPartido'), ('eventos.orgaos.id')
)
SELECT l.link, count(p.link) AS refs, count(p.link) - count(value) AS null_refs,
    count(value) FILTER (found IS NOT TRUE) AS orphans,
    count(DISTINCT value) FILTER (found IS NOT TRUE) AS orphan_values
FROM links l LEFT JOIN pointers p ON p.link = l.link GROUP BY l.link
