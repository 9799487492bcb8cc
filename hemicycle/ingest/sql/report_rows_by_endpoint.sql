SELECT endpoint, count(*) AS linhas FROM landed
WHERE record IS NOT NULL AND endpoint IN (SELECT tabela FROM result_of(silver.silver_build_all))
GROUP BY endpoint
