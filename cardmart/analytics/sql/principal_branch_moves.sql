WITH principal AS (
    SELECT num_cpf_cnpj, quarter(dat_transacao) AS q, cod_cooperativa, cod_agencia, count(*) AS n
    FROM stg_transacoes
    SEMI JOIN stg_agencias USING (cod_cooperativa, cod_agencia)
    SEMI JOIN stg_associados USING (num_cpf_cnpj)
    WHERE year(dat_transacao) = 2025
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY num_cpf_cnpj, q ORDER BY n DESC, cod_cooperativa, cod_agencia) = 1
)
SELECT num_cpf_cnpj, o.cod_cooperativa AS old_cooperativa, o.cod_agencia AS old_agencia, o.n AS old_count,
    p.cod_cooperativa AS new_cooperativa, p.cod_agencia AS new_agencia, p.n AS new_count
FROM principal o JOIN principal p USING (num_cpf_cnpj)
WHERE o.q = 3 AND p.q = 4 AND (o.cod_cooperativa, o.cod_agencia) <> (p.cod_cooperativa, p.cod_agencia)
