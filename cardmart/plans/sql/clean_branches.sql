SELECT * EXCLUDE (raw)
FROM branch_values
QUALIFY row_number() OVER (PARTITION BY dat_lote, cod_cooperativa, cod_agencia ORDER BY id_linha) = 1
