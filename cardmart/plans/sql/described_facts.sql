-- The facts of a star over the stored tables, without their surrogate keys.
SELECT dat_transacao AS dat_hora_transacao, vlr_transacao, dat_transacao::DATE AS dat_completa, num_cpf_cnpj, des_faixa_renda,
    cod_cooperativa, cod_agencia, des_nome_agencia, num_plastico, cards.cod_conta, nom_modalidade, nom_cidade_estabelecimento
FROM fact_rows
JOIN newest_accounts cards USING (num_plastico)
LEFT JOIN dim_faixa_renda USING (cod_faixa_renda)
