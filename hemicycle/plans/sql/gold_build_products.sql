SELECT 'gold_atlas_frentes' AS tabela, count(*) AS linhas FROM result_of(analytics.membership_atlas)
UNION ALL SELECT 'gold_frente_diversidade_hhi', count(*) FROM result_of(analytics.concentration_hhi)
UNION ALL SELECT 'gold_deputados_em_n_frentes', count(*) FROM result_of(analytics.top_members_by_groups)
UNION ALL SELECT 'gold_taxa_presenca', count(*) FROM result_of(analytics.attendance_rate)
UNION ALL SELECT 'gold_densidade_semanal', count(*) FROM result_of(analytics.weekly_density)
UNION ALL SELECT 'gold_eventos_futuros', count(*) FROM result_of(analytics.upcoming_events)
UNION ALL SELECT 'gold_alinhamento_frente', count(*) FROM result_of(analytics.caucus_cohesion)
UNION ALL SELECT 'gold_alinhamento_partido', count(*) FROM result_of(analytics.party_cohesion)
UNION ALL SELECT 'gold_ceap_ranking_fornecedor', count(*) FROM result_of(analytics.supplier_ranking)
UNION ALL SELECT 'gold_ceap_mensal_partido', count(*) FROM result_of(analytics.monthly_spend)
UNION ALL SELECT 'gold_ceap_anomalia_zscore', count(*) FROM result_of(analytics.zscore_anomalies)
UNION ALL SELECT 'gold_ceap_top_categoria', count(*) FROM result_of(analytics.top_n_per_category)
UNION ALL SELECT 'gold_cpis', count(*) FROM result_of(analytics.inquiry_audit)
UNION ALL SELECT 'gold_engajamento', count(*) FROM result_of(analytics.engagement_score)
UNION ALL SELECT 'gold_absenteismo', count(*) FROM result_of(analytics.absenteeism)
