SELECT num_cpf_cnpj, dat_ultima_transacao, qtd_transacoes_3m, vlr_total_3m,
    (1 + 5 * (rank() OVER (ORDER BY dat_ultima_transacao) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY qtd_transacoes_3m) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY vlr_total_3m) - 1) // count(*) OVER ())::INT AS volume_score
FROM member_indicators SEMI JOIN stg_associados USING (num_cpf_cnpj)
