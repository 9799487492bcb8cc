SELECT id_votacao, coalesce(contains(descricao, 'Total:'), false) AS nominal,
    CASE WHEN length(digits) BETWEEN 1 AND 9 THEN digits::BIGINT END AS announced, coalesce(n, 0) AS landed,
    CASE WHEN listed IS NULL THEN 'unlisted' WHEN NOT nominal AND landed = 0 THEN 'symbolic'
        WHEN NOT nominal THEN 'missed' WHEN landed = 0 THEN 'no_votes' WHEN announced = landed THEN 'match'
        ELSE 'mismatch' END AS verdict
FROM (SELECT *, true AS listed, regexp_extract(descricao, 'Total: *(\d*)', 1) AS digits FROM ballots)
FULL JOIN (SELECT id_votacao, count(*) AS n FROM votes GROUP BY ALL) USING (id_votacao)
WHERE id_votacao IS NOT NULL
