SELECT id_evento, id_deputado, sigla_partido, sigla_uf FROM attendance
