SELECT DISTINCT ON (cod_faixa_renda) * EXCLUDE (dat_lote) FROM band_versions ORDER BY dat_lote DESC, des_faixa_renda DESC
