SELECT DISTINCT ON (cod_cooperativa, cod_agencia) * EXCLUDE (dat_lote) FROM branch_versions ORDER BY dat_lote DESC
