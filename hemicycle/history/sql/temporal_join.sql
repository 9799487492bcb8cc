SELECT v.id_votacao, v.id_deputado, v.tipo_voto, v.data_registro_voto, h.sigla_partido, h.sigla_uf, h.valid_from
FROM votes v LEFT JOIN result_of(history.scd2_history) h
    ON h.id_deputado = v.id_deputado AND h.valid_from <= v.data_registro_voto
    AND v.data_registro_voto < coalesce(h.valid_to, TIMESTAMP 'infinity')
