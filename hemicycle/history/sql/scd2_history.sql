SELECT id_deputado, sigla_partido, sigla_uf, seen_at AS valid_from,
    lead(seen_at) OVER (PARTITION BY id_deputado ORDER BY seen_at) AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT * FROM member_observations WINDOW by_time AS (PARTITION BY id_deputado ORDER BY seen_at)
    QUALIFY row_number() OVER by_time = 1 OR sigla_partido IS DISTINCT FROM lag(sigla_partido) OVER by_time
        OR sigla_uf IS DISTINCT FROM lag(sigla_uf) OVER by_time
)
