SELECT tabela, linhas FROM result_of(plans.gold_build_star) WHERE deputados IS NOT NULL
