WITH months AS (
    SELECT b.cod_cooperativa, b.cod_agencia, num_mes, count(dat_transacao) AS qtd_transacoes,
        coalesce(sum(vlr_transacao), 0)::DECIMAL(25, 2) AS volume_total,
        coalesce(sum(vlr_transacao) FILTER (nom_modalidade = 'CREDITO'), 0)::DECIMAL(25, 2) AS volume_credito,
        coalesce(sum(vlr_transacao) FILTER (nom_modalidade = 'DEBITO'), 0)::DECIMAL(25, 2) AS volume_debito
    FROM (SELECT *, unnest(range(1, 13))::SMALLINT AS num_mes FROM stg_agencias) b
    LEFT JOIN fact_rows f
        ON f.cod_cooperativa = b.cod_cooperativa AND f.cod_agencia = b.cod_agencia AND month(dat_transacao) = num_mes
    GROUP BY ALL
)
SELECT *, (sum(volume_total) OVER w)::DECIMAL(25, 2) AS volume_ytd,
    CASE WHEN lag(volume_total) OVER w > 0 THEN (volume_total - lag(volume_total) OVER w) / lag(volume_total) OVER w END AS growth
FROM months
WINDOW w AS (PARTITION BY cod_cooperativa, cod_agencia ORDER BY num_mes)
