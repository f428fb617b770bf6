WITH grid AS (SELECT *, make_date(2025, unnest(range(1, 13)), 1) AS month_start FROM stg_associados)
SELECT year(dat_associacao)::INT AS join_year, month_start, count(DISTINCT m.num_cpf_cnpj) AS cohort_size,
    count(DISTINCT t.num_cpf_cnpj) AS active_members, count(dat_transacao) AS qtd_transacoes,
    coalesce(sum(vlr_transacao), 0)::DECIMAL(25, 2) AS volume_total, active_members / cohort_size AS active_share
FROM grid m
LEFT JOIN stg_transacoes t ON t.num_cpf_cnpj = m.num_cpf_cnpj AND date_trunc('month', dat_transacao) = month_start
GROUP BY 1, 2
