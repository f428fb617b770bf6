WITH bounds AS (SELECT date_trunc('month', max(dat_transacao))::DATE AS period_end FROM stg_transacoes HAVING count(*) > 0)
SELECT m.num_cpf_cnpj, period_end, if(count(dat_transacao) = 0, 'never', 'lapsed') AS status,
    count(dat_transacao) AS qtd_transacoes, coalesce(sum(vlr_transacao), 0)::DECIMAL(25, 2) AS volume_total,
    max(dat_transacao) AS dat_ultima_transacao, (period_end - max(dat_transacao)::DATE)::INT AS days_idle
FROM (FROM stg_associados, bounds) m
LEFT JOIN stg_transacoes t ON t.num_cpf_cnpj = m.num_cpf_cnpj AND dat_transacao < period_end
GROUP BY 1, 2
HAVING count(*) FILTER (dat_transacao >= period_end - INTERVAL 3 MONTH) = 0
