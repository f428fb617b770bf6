SELECT m.*, b.des_faixa_renda,
    count(dat_transacao) AS qtd_transacoes,
    sum(vlr_transacao)::DECIMAL(25, 2) AS volume_total,
    max(dat_transacao) AS dat_ultima_transacao
FROM stg_associados m
LEFT JOIN dim_faixa_renda b USING (cod_faixa_renda)
LEFT JOIN stg_transacoes USING (num_cpf_cnpj)
GROUP BY ALL
