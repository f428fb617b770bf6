-- The facts of a star over the tables that the deliveries leave, without their surrogate keys.
SELECT dat_transacao AS dat_hora_transacao, vlr_transacao, dat_transacao::DATE AS dat_completa, num_cpf_cnpj, des_faixa_renda,
    cod_cooperativa, cod_agencia, des_nome_agencia, num_plastico, cards.cod_conta, nom_modalidade, nom_cidade_estabelecimento
FROM loaded_transactions
JOIN dim_member USING (num_cpf_cnpj)
JOIN load_branches USING (cod_cooperativa, cod_agencia)
JOIN dim_card cards USING (num_plastico)
WHERE year(dat_transacao) = 2025 AND nom_modalidade IN ('CREDITO', 'DEBITO')
