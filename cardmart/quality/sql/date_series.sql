WITH days AS (
    SELECT unnest(generate_series(min(dat_transacao)::DATE, max(dat_transacao)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM stg_transacoes
)
SELECT day, count(dat_transacao) AS qtd_transacoes, sum(vlr_transacao)::DECIMAL(25, 2) AS volume_total
FROM days LEFT JOIN stg_transacoes ON dat_transacao::DATE = day
GROUP BY ALL
