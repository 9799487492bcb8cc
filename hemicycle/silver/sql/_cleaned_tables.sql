-- The views that the other statements share: every raw row in silver form, and the latest row per key.
members AS (
    SELECT id AS id_deputado, uri, nome, siglaPartido AS sigla_partido, siglaUf AS sigla_uf,
        idLegislatura AS id_legislatura, uriPartido AS uri_partido, urlFoto AS url_foto, email
    FROM deputados QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
parties AS (
    SELECT id AS id_partido, uri, sigla AS sigla_partido, nome AS nome_partido
    FROM partidos QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
caucuses AS (
    SELECT id AS id_frente, uri, titulo AS nome_frente, idLegislatura AS id_legislatura
    FROM frentes QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
memberships AS (
    SELECT _parent_id AS id_frente, id AS id_deputado, nome AS nome_deputado, siglaPartido AS sigla_partido,
        siglaUf AS sigla_uf, idLegislatura, titulo, codTitulo
    FROM frente_membros QUALIFY row_number() OVER (PARTITION BY _parent_id, id ORDER BY seq DESC) = 1
),
bodies AS (
    SELECT id AS id_orgao, uri, sigla AS sigla_orgao, nome AS nome_orgao, apelido, codTipoOrgao AS cod_tipo_orgao,
        tipoOrgao AS tipo_orgao, time_text(dataInicio)::DATE AS data_inicio, time_text(dataFim)::DATE AS data_fim
    FROM orgaos QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
sittings AS (
    SELECT id AS id_evento, uri, time_text(dataHoraInicio) AS data_hora_inicio,
        time_text(dataHoraFim) AS data_hora_fim, situacao, descricaoTipo AS descricao_tipo, descricao,
        localEvento.nome AS localEvento_nome, localEvento.predio AS localEvento_predio,
        localEvento.sala AS localEvento_sala, localEvento.andar AS localEvento_andar, orgaos AS hosts
    FROM eventos QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
attendance AS (
    SELECT _parent_id AS id_evento, id AS id_deputado, nome, siglaPartido AS sigla_partido, siglaUf AS sigla_uf,
        idLegislatura
    FROM evento_deputados QUALIFY row_number() OVER (PARTITION BY _parent_id, id ORDER BY seq DESC) = 1
),
ballots AS (
    SELECT id AS id_votacao, uri, data, time_text(dataHoraRegistro) AS data_hora_registro, siglaOrgao, descricao,
        aprovacao
    FROM votacoes QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
vote_deliveries AS (
    SELECT seq, time_text(_audit.ingest_ts) AS ingest_ts, _parent_id AS id_votacao, deputado_.id AS id_deputado,
        deputado_.nome AS nome_deputado, deputado_.siglaPartido AS sigla_partido, deputado_.siglaUf AS sigla_uf,
        tipoVoto AS tipo_voto, time_text(dataRegistroVoto) AS data_registro_voto
    FROM votacao_votos
),
votes AS (
    SELECT * EXCLUDE (seq, ingest_ts) FROM vote_deliveries
    QUALIFY row_number() OVER (PARTITION BY id_votacao, id_deputado ORDER BY seq DESC) = 1
),
counted_votes AS (
    SELECT *, tipo_voto = 'Sim' AS is_yes FROM votes WHERE tipo_voto IN ('Sim', 'Não', 'Nao')
),
caucus_tallies AS (
    SELECT id_votacao, id_frente, count(*) FILTER (is_yes) AS sim, count(*) FILTER (NOT is_yes) AS nao
    FROM counted_votes JOIN memberships USING (id_deputado)
    GROUP BY ALL HAVING count(*) >= 2
),
expense_deliveries AS (
    SELECT seq, time_text(_audit.ingest_ts) AS ingest_ts, _audit.source_url AS source_url,
        _parent_id AS id_deputado, codDocumento AS cod_documento, ano, mes, tipoDespesa AS tipo_despesa,
        tipoDocumento AS tipo_documento, numDocumento AS num_documento, dataDocumento AS data_texto,
        time_text(dataDocumento) AS data_documento, money(valorDocumento) AS valor_documento,
        money(valorLiquido) AS valor_liquido, money(valorGlosa) AS valor_glosa, nomeFornecedor AS nome_fornecedor,
        cnpjCpfFornecedor AS cnpj_fornecedor, urlDocumento AS url_documento
    FROM deputado_despesas
),
expenses AS (
    SELECT * EXCLUDE (ingest_ts, source_url) FROM expense_deliveries
    QUALIFY row_number() OVER (PARTITION BY id_deputado, cod_documento ORDER BY seq DESC) = 1
),
member_observations AS (
    SELECT id AS id_deputado, siglaPartido AS sigla_partido, siglaUf AS sigla_uf, seen_at
    FROM (SELECT *, time_text(_audit.ingest_ts) AS seen_at FROM deputados)
    WHERE id IS NOT NULL AND seen_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, seen_at ORDER BY seq DESC) = 1
),
landed AS (
    SELECT seq, delivery, file_name, file_name[:-7] AS endpoint,
        coalesce(regexp_full_match(line_text, '[ \t]*'), true) AS blank,
        CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS record
    FROM landed_lines WHERE ends_with(file_name, '.jsonl')
)
