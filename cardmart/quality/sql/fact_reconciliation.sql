SELECT t.cod_cooperativa, date_trunc('month', dat_transacao)::DATE AS month_start,
    CASE WHEN year(dat_transacao) <> 2025 THEN 'outside_calendar'
         WHEN coalesce(nom_modalidade, '') NOT IN ('CREDITO', 'DEBITO') THEN 'invalid_mode'
         WHEN m.num_cpf_cnpj IS NULL THEN 'unknown_member'
         WHEN b.cod_agencia IS NULL THEN 'unknown_branch'
         ELSE 'in_fact' END AS outcome,
    count(*) AS qtd_transacoes, sum(vlr_transacao)::DECIMAL(25, 2) AS volume_total
FROM stg_transacoes t
LEFT JOIN stg_associados m USING (num_cpf_cnpj)
LEFT JOIN stg_agencias b USING (cod_cooperativa, cod_agencia)
GROUP BY ALL
