WITH principal AS (
    SELECT num_cpf_cnpj, cod_cooperativa, cod_agencia, des_nome_agencia, count(*) AS principal_count
    FROM stg_transacoes JOIN stg_agencias USING (cod_cooperativa, cod_agencia)
    WHERE dat_transacao >= '2025-10-01' AND dat_transacao < '2026-01-01'
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY num_cpf_cnpj ORDER BY count(*) DESC, cod_cooperativa, cod_agencia) = 1
)
SELECT num_cpf_cnpj, cod_cooperativa AS cod_cooperativa_principal, cod_agencia AS cod_agencia_principal,
    des_nome_agencia AS des_agencia_principal, principal_count, qtd_transacoes_3m
FROM member_indicators LEFT JOIN principal USING (num_cpf_cnpj)
