-- The activity of October to December 2025, for every member id that has any.
SELECT num_cpf_cnpj,
    count(DISTINCT month(dat_transacao)) = 3 AS flg_associado_frequente,
    count(*) FILTER (nom_modalidade = 'CREDITO') > 0 AS flg_ativo_credito,
    count(*) FILTER (nom_modalidade = 'DEBITO') > 0 AS flg_ativo_debito,
    count(*) AS qtd_transacoes_3m,
    coalesce(sum(vlr_transacao), 0)::DECIMAL(25, 2) AS vlr_total_3m,
    coalesce(sum(vlr_transacao) FILTER (nom_modalidade = 'CREDITO'), 0)::DECIMAL(25, 2) AS vlr_credito_3m,
    coalesce(sum(vlr_transacao) FILTER (nom_modalidade = 'DEBITO'), 0)::DECIMAL(25, 2) AS vlr_debito_3m,
    max(dat_transacao) AS dat_ultima_transacao
FROM stg_transacoes
WHERE dat_transacao >= '2025-10-01' AND dat_transacao < '2026-01-01'
GROUP BY 1
