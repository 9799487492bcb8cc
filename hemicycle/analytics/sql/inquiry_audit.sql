SELECT id_orgao, sigla_orgao, nome_orgao, tipo_orgao, data_inicio, data_fim,
    (data_fim - data_inicio)::INTEGER AS duracao_dias, coalesce(duracao_dias > 180, false) AS excedeu_prazo
FROM bodies WHERE regexp_matches(lower(nome_orgao), 'cpi|cpmi|inquerito|inquérito')
