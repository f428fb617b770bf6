WITH deliveries AS (
    SELECT dat_lote, lag(dat_lote) OVER (ORDER BY dat_lote) AS previous FROM (SELECT DISTINCT dat_lote FROM raw_transacoes)
)
SELECT dat_lote, date_trunc('month', dat_transacao)::DATE AS month_start,
    count(*) AS qtd_transacoes, sum(vlr_transacao)::DECIMAL(25, 2) AS volume_total,
    min(dat_lote - dat_transacao::DATE)::INT AS min_delay_days, max(dat_lote - dat_transacao::DATE)::INT AS max_delay_days,
    coalesce(last_day(dat_transacao) < previous, false) AS reopens_month
FROM clean_transactions JOIN deliveries USING (dat_lote)
WHERE dat_transacao IS NOT NULL
GROUP BY ALL
