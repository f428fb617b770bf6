SELECT cod_cooperativa, des_nome_cooperativa, year(dat_transacao)::SMALLINT AS num_ano, monthname(dat_transacao) AS des_mes,
    count(*) AS qtd_transacoes, sum(vlr_transacao)::DECIMAL(25, 2) AS volume_total
FROM fact_rows
GROUP BY ALL
