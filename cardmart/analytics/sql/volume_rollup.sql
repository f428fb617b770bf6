SELECT org_level, if(org_level = 'all', NULL, cod_cooperativa) AS cod_cooperativa,
    if(org_level = 'branch', cod_agencia, NULL) AS cod_agencia, time_level,
    CASE time_level WHEN 'year' THEN 2025 WHEN 'semester' THEN (month(dat_transacao) + 5) // 6
         WHEN 'quarter' THEN quarter(dat_transacao) ELSE month(dat_transacao) END::INT AS period_no,
    count(*) AS qtd_transacoes, sum(vlr_transacao)::DECIMAL(25, 2) AS volume_total, count(DISTINCT num_cpf_cnpj) AS member_count
FROM fact_rows,
    unnest(['all', 'cooperative', 'branch']) AS units(org_level),
    unnest(['year', 'semester', 'quarter', 'month']) AS periods(time_level)
GROUP BY 1, 2, 3, 4, 5
