WITH records AS (SELECT *, count(*) OVER (PARTITION BY endpoint) AS n FROM landed WHERE record IS NOT NULL),
fields AS (SELECT *, unnest(json_keys(record)) AS field FROM records)
SELECT endpoint, field, count(*) FILTER (kind = 'NULL') AS n_null, count(*) FILTER (kind = 'VARCHAR') AS n_text,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
    count(*) FILTER (kind IN ('BOOLEAN', 'OBJECT', 'ARRAY')) AS n_other, max(n) - count(*) AS n_absent,
    min(delivery) AS first_delivery, max(delivery) AS last_delivery
FROM (SELECT *, json_type(record, '/' || field) AS kind FROM fields) GROUP BY endpoint, field
