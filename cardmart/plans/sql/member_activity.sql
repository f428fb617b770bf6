SELECT m.*, f.des_faixa_renda, cod_cooperativa_principal, cod_agencia_principal, b.des_nome_agencia AS des_agencia_principal,
    a.* EXCLUDE (as_of_month, num_cpf_cnpj, cod_cooperativa_principal, cod_agencia_principal),
    TIMESTAMP '2026-01-15' AS dat_geracao_flat
FROM stg_associados m
JOIN member_activity_backfill a USING (num_cpf_cnpj)
LEFT JOIN dim_faixa_renda f USING (cod_faixa_renda)
LEFT JOIN stg_agencias b ON b.cod_cooperativa = cod_cooperativa_principal AND b.cod_agencia = cod_agencia_principal
WHERE as_of_month = DATE '2026-01-01'
