SELECT DISTINCT ON (num_cpf_cnpj) * EXCLUDE (dat_lote) FROM member_versions ORDER BY dat_lote DESC
