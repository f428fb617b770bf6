WITH dated AS (SELECT *, date_trunc('month', dat_transacao)::DATE AS m FROM stg_transacoes),
runs AS (SELECT *, m - to_months(dense_rank() OVER (PARTITION BY num_cpf_cnpj ORDER BY m)::INT) AS run FROM dated)
SELECT num_cpf_cnpj, min(m) AS first_month, max(m) AS last_month, count(DISTINCT m)::INT AS month_count,
    count(*) AS qtd_transacoes, sum(vlr_transacao)::DECIMAL(25, 2) AS volume_total
FROM runs
GROUP BY num_cpf_cnpj, run
