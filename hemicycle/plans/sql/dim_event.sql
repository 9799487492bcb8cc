SELECT id_evento, data_hora_inicio, data_hora_fim, descricao_tipo, situacao FROM sittings
