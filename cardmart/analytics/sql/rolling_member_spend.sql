SELECT id_transacao, num_cpf_cnpj, dat_transacao, count(*) OVER span AS qtd_90d,
    coalesce(sum(vlr_transacao) OVER span, 0)::DECIMAL(25, 2) AS vlr_total_90d,
    coalesce(sum(vlr_transacao) FILTER (nom_modalidade = 'CREDITO') OVER span, 0)::DECIMAL(25, 2) AS vlr_credito_90d,
    coalesce(sum(vlr_transacao) FILTER (nom_modalidade = 'DEBITO') OVER span, 0)::DECIMAL(25, 2) AS vlr_debito_90d
FROM stg_transacoes
WINDOW span AS (
    PARTITION BY num_cpf_cnpj ORDER BY epoch_us(dat_transacao) RANGE BETWEEN 90 * 86400000000 - 1 PRECEDING AND CURRENT ROW
)
