SELECT ano, mes, sigla_partido, coalesce(sum(valor_liquido), 0)::DECIMAL(28, 2) AS total, count(cod_documento) AS qtd
FROM expenses LEFT JOIN members USING (id_deputado) GROUP BY ALL
