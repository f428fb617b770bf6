WITH recent AS (
    FROM loaded_transactions WHERE dat_transacao >= '2025-10-01' AND dat_transacao < '2026-01-01'
),
principal AS (
    SELECT num_cpf_cnpj, cod_cooperativa, cod_agencia, des_nome_agencia
    FROM recent JOIN load_branches USING (cod_cooperativa, cod_agencia)
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY num_cpf_cnpj ORDER BY count(*) DESC, cod_cooperativa, cod_agencia) = 1
),
as_inserted AS (
    SELECT m.*, f.des_faixa_renda, cod_cooperativa_principal, cod_agencia_principal, b.des_nome_agencia AS des_agencia_principal
    FROM stg_associados m
    JOIN member_activity_backfill USING (num_cpf_cnpj)
    LEFT JOIN dim_faixa_renda f USING (cod_faixa_renda)
    LEFT JOIN stg_agencias b ON b.cod_cooperativa = cod_cooperativa_principal AND b.cod_agencia = cod_agencia_principal
    WHERE as_of_month = DATE '2025-12-01'
    UNION ALL
    SELECT m.*, f.des_faixa_renda, p.cod_cooperativa, p.cod_agencia, p.des_nome_agencia
    FROM load_members m
    ANTI JOIN stg_associados USING (num_cpf_cnpj)
    LEFT JOIN load_income_bands f USING (cod_faixa_renda)
    LEFT JOIN principal p USING (num_cpf_cnpj)
)
SELECT m.*,
    count(DISTINCT month(dat_transacao)) = 3 AS flg_associado_frequente,
    count(*) FILTER (nom_modalidade = 'CREDITO') > 0 AS flg_ativo_credito,
    count(*) FILTER (nom_modalidade = 'DEBITO') > 0 AS flg_ativo_debito,
    count(dat_transacao) AS qtd_transacoes_3m,
    coalesce(sum(vlr_transacao), 0)::DECIMAL(25, 2) AS vlr_total_3m,
    coalesce(sum(vlr_transacao) FILTER (nom_modalidade = 'CREDITO'), 0)::DECIMAL(25, 2) AS vlr_credito_3m,
    coalesce(sum(vlr_transacao) FILTER (nom_modalidade = 'DEBITO'), 0)::DECIMAL(25, 2) AS vlr_debito_3m,
    max(dat_transacao) AS dat_ultima_transacao,
    TIMESTAMP '2026-01-15' AS dat_geracao_flat
FROM as_inserted m LEFT JOIN recent USING (num_cpf_cnpj)
GROUP BY ALL
