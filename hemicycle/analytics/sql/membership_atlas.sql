SELECT s.id_frente, s.id_deputado, m.nome, m.sigla_partido, m.sigla_uf, c.nome_frente, c.id_legislatura
FROM memberships s LEFT JOIN members m USING (id_deputado) LEFT JOIN caucuses c USING (id_frente)
