SELECT id_partido, sigla_partido, nome_partido FROM parties
