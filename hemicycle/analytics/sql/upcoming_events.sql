SELECT * FROM result_of(silver.silver_events) WHERE data_hora_inicio > TIMESTAMP '2026-07-01'
