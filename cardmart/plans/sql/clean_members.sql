SELECT * EXCLUDE (raw)
FROM member_values
QUALIFY row_number() OVER (PARTITION BY dat_lote, num_cpf_cnpj ORDER BY dat_associacao DESC NULLS LAST, id_linha) = 1
