SELECT sk_modalidade::BIGINT AS sk_modalidade, nom_modalidade, count(dat_transacao) AS qtd_transacoes,
    sum(vlr_transacao)::DECIMAL(25, 2) AS volume_total
FROM (VALUES (1, 'CREDITO'), (2, 'DEBITO')) AS modes(sk_modalidade, nom_modalidade)
LEFT JOIN stg_transacoes USING (nom_modalidade)
GROUP BY ALL
