SELECT id_deputado, cod_documento, ano, mes, tipo_despesa, valor_liquido, nome_fornecedor, cnpj_fornecedor,
    data_documento
FROM expenses
