SELECT *
FROM clean_transactions
SEMI JOIN stg_associados USING (num_cpf_cnpj)
SEMI JOIN stg_agencias USING (cod_cooperativa, cod_agencia)
WHERE cod_conta BETWEEN -2147483648 AND 2147483647 AND num_plastico IS NOT NULL AND dat_transacao IS NOT NULL
  AND coalesce(length(nom_cidade_estabelecimento), 0) <= 100
