WITH RECURSIVE logged AS (SELECT *, (run_id, endpoint, parent_id, ano)::VARCHAR AS request FROM api_responses),
answers AS (
    SELECT request, pagina,
        [piece FOR piece IN string_split(link_header, ',') IF contains(piece, 'rel="next"')][1] AS link,
        coalesce(try_cast(regexp_extract(link, '[?&]pagina=(-?\d+)[&#>]', 1) AS BIGINT), pagina + 1::BIGINT) AS target
    FROM logged WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY request, pagina ORDER BY seq) = 1
),
walk AS (
    SELECT * FROM answers WHERE pagina = 1
    UNION ALL
    SELECT a.* FROM walk w JOIN answers a ON a.request = w.request AND a.pagina = w.target
    WHERE w.link IS NOT NULL AND w.target > w.pagina
),
ends AS (
    SELECT *, count(*) OVER (PARTITION BY request) AS visited FROM walk
    QUALIFY pagina = max(pagina) OVER (PARTITION BY request)
)
SELECT run_id, endpoint, parent_id, ano, coalesce(visited, 0) AS pages, pagina AS last_page,
    CASE WHEN pagina IS NULL THEN 'cut' WHEN link IS NULL THEN 'complete' WHEN target <= pagina THEN 'stalled'
        ELSE 'cut' END AS ending,
    answered - pages AS unvisited
FROM (
    SELECT request, run_id, endpoint, parent_id, ano, count(DISTINCT pagina) FILTER (status = 200) AS answered
    FROM logged GROUP BY ALL
) LEFT JOIN ends USING (request)
