SELECT num_plastico, first(cod_conta ORDER BY dat_transacao DESC, cod_conta DESC) AS cod_conta,
    max(dat_transacao) AS dat_ultima_transacao
FROM stg_transacoes
GROUP BY 1
