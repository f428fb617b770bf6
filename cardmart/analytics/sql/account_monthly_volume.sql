SELECT cards.cod_conta, month(dat_transacao)::SMALLINT AS num_mes, count(*) AS qtd_transacoes,
    count(DISTINCT num_plastico) AS card_count, count(DISTINCT num_cpf_cnpj) AS member_count,
    coalesce(sum(vlr_transacao) FILTER (nom_modalidade = 'CREDITO'), 0)::DECIMAL(25, 2) AS volume_credito,
    coalesce(sum(vlr_transacao) FILTER (nom_modalidade = 'DEBITO'), 0)::DECIMAL(25, 2) AS volume_debito,
    count(*) FILTER (f.cod_conta <> cards.cod_conta) AS moved_count
FROM fact_rows f JOIN newest_accounts cards USING (num_plastico)
GROUP BY 1, 2
