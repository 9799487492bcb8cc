SELECT seq, id, dataHoraInicio, descricao, localEvento.nome AS local_nome, localEvento IS NOT NULL AS has_local,
    len(orgaos)::INTEGER AS n_orgaos, orgaos[1].id AS first_orgao, _audit.source_url AS source_url
FROM eventos
