SELECT row_number() OVER (ORDER BY data_inicio DESC NULLS LAST, id_orgao NULLS LAST) AS posicao, *
FROM result_of(analytics.inquiry_audit)
