-- The staged transactions that a star for 2025 holds, with their member's and branch's attributes.
SELECT *
FROM stg_transacoes
JOIN stg_associados USING (num_cpf_cnpj)
JOIN stg_agencias USING (cod_cooperativa, cod_agencia)
WHERE year(dat_transacao) = 2025 AND nom_modalidade IN ('CREDITO', 'DEBITO')
