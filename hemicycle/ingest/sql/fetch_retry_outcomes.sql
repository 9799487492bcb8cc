SELECT run_id, endpoint, parent_id, ano, pagina, attempts, status, outcome, wait_seconds
FROM result_of(ingest._last_attempts)
