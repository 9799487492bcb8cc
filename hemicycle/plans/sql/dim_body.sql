SELECT id_orgao, sigla_orgao, nome_orgao, tipo_orgao, cod_tipo_orgao FROM bodies
