SELECT 'report_most_diverse' AS report, posicao, id_frente::VARCHAR AS subject, hhi::DOUBLE AS measure
FROM result_of(reports.report_most_diverse)
UNION ALL SELECT 'report_top_attendance', posicao, id_deputado::VARCHAR, taxa_presenca::DOUBLE
FROM result_of(reports.report_top_attendance)
UNION ALL SELECT 'report_most_cohesive', posicao, id_frente::VARCHAR, alinhamento::DOUBLE
FROM result_of(reports.report_most_cohesive)
UNION ALL SELECT 'report_top_suppliers', posicao, cnpj_fornecedor::VARCHAR, valor_total::DOUBLE
FROM result_of(reports.report_top_suppliers)
UNION ALL SELECT 'report_top_anomalies', posicao, id_deputado::VARCHAR, zscore::DOUBLE
FROM result_of(reports.report_top_anomalies)
UNION ALL SELECT 'report_inquiries', posicao, id_orgao::VARCHAR, duracao_dias::DOUBLE
FROM result_of(reports.report_inquiries)
UNION ALL SELECT 'report_most_engaged', posicao, id_deputado::VARCHAR, engajamento::DOUBLE
FROM result_of(reports.report_most_engaged)
UNION ALL SELECT 'report_most_absent', posicao, id_deputado::VARCHAR, taxa_ausencia::DOUBLE
FROM result_of(reports.report_most_absent)
