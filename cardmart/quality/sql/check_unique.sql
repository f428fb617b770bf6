SELECT dat_lote, 'associados' AS feed, num_cpf_cnpj AS key_value, count(*) AS row_count,
    count(DISTINCT (des_nome_associado, dat_associacao, cod_faixa_renda, des_faixa_renda)) AS version_count
FROM member_values
GROUP BY 1, 2, 3
HAVING key_value IS NOT NULL AND count(*) > 1
UNION ALL
SELECT dat_lote, 'agencias', cod_cooperativa || '/' || cod_agencia AS key_value, count(*),
    count(DISTINCT (des_nome_cooperativa, des_nome_agencia))
FROM branch_values
GROUP BY 1, 2, 3
HAVING key_value IS NOT NULL AND count(*) > 1
