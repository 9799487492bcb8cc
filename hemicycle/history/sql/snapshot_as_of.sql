SELECT as_of, id_deputado, sigla_partido, sigla_uf, valid_from, is_current
FROM (SELECT *, unnest([TIMESTAMP '2024-05-10', TIMESTAMP '2026-06-01']) AS as_of FROM result_of(history.scd2_history))
WHERE valid_from <= as_of
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY as_of, id_deputado)
