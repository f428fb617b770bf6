WITH months AS (SELECT (DATE '2025-02-01' + to_months(n::INT))::DATE AS as_of_month FROM range(12) AS offsets(n)),
recent AS (
    FROM months JOIN stg_transacoes ON dat_transacao >= as_of_month - INTERVAL 3 MONTH AND dat_transacao < as_of_month
),
principal AS (
    SELECT as_of_month, num_cpf_cnpj, cod_cooperativa AS cod_cooperativa_principal, cod_agencia AS cod_agencia_principal
    FROM recent SEMI JOIN stg_agencias USING (cod_cooperativa, cod_agencia)
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY as_of_month, num_cpf_cnpj ORDER BY count(*) DESC, cod_cooperativa, cod_agencia) = 1
)
SELECT as_of_month, num_cpf_cnpj, cod_cooperativa_principal, cod_agencia_principal,
    count(DISTINCT month(dat_transacao)) = 3 AS flg_associado_frequente,
    count(*) FILTER (nom_modalidade = 'CREDITO') > 0 AS flg_ativo_credito,
    count(*) FILTER (nom_modalidade = 'DEBITO') > 0 AS flg_ativo_debito,
    count(dat_transacao) AS qtd_transacoes_3m,
    coalesce(sum(vlr_transacao), 0)::DECIMAL(25, 2) AS vlr_total_3m,
    coalesce(sum(vlr_transacao) FILTER (nom_modalidade = 'CREDITO'), 0)::DECIMAL(25, 2) AS vlr_credito_3m,
    coalesce(sum(vlr_transacao) FILTER (nom_modalidade = 'DEBITO'), 0)::DECIMAL(25, 2) AS vlr_debito_3m,
    max(dat_transacao) AS dat_ultima_transacao
FROM (FROM months, stg_associados)
LEFT JOIN principal USING (as_of_month, num_cpf_cnpj)
LEFT JOIN recent USING (as_of_month, num_cpf_cnpj)
GROUP BY ALL
