-- The facts of a continuously fed star, without their surrogate keys.
SELECT id_transacao, dat_transacao AS dat_hora_transacao, vlr_transacao, dat_transacao::DATE AS dat_completa, num_cpf_cnpj,
    cod_cooperativa, cod_agencia, num_plastico, nom_modalidade, nom_cidade_estabelecimento
FROM fact_rows
