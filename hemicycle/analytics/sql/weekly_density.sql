SELECT isoyear(data_hora_inicio)::INTEGER AS ano, week(data_hora_inicio)::INTEGER AS semana, count(*) AS qtd_eventos
FROM sittings WHERE data_hora_inicio IS NOT NULL GROUP BY ALL
