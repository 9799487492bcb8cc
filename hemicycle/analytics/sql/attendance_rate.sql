SELECT id_deputado, n_presencas, total_eventos, n_presencas / total_eventos AS taxa_presenca,
    nome, sigla_partido, sigla_uf
FROM (
    SELECT id_deputado, count(*) AS n_presencas, (SELECT count(DISTINCT id) FROM eventos) AS total_eventos
    FROM attendance WHERE id_deputado IS NOT NULL GROUP BY id_deputado
) LEFT JOIN members USING (id_deputado)
WHERE total_eventos > 0
