SELECT cod_cooperativa_principal, cod_faixa_renda, des_faixa_renda, count(*) AS member_count,
    count(*) FILTER (flg_associado_frequente) AS frequent_count,
    count(*) FILTER (flg_ativo_credito AND NOT flg_ativo_debito) AS credit_only_count,
    count(*) FILTER (flg_ativo_debito AND NOT flg_ativo_credito) AS debit_only_count,
    count(*) FILTER (flg_ativo_credito AND flg_ativo_debito) AS both_count,
    sum(vlr_total_3m)::DECIMAL(25, 2) AS volume_total,
    frequent_count / member_count AS frequent_share
FROM member_activity
GROUP BY 1, 2, 3
