WITH totals AS (
    SELECT cod_cooperativa, cod_agencia, num_cpf_cnpj, des_nome_associado, count(*) AS qtd_transacoes,
        coalesce(sum(vlr_transacao), 0)::DECIMAL(25, 2) AS volume_total
    FROM fact_rows GROUP BY ALL
)
SELECT cod_cooperativa, cod_agencia, (row_number() OVER (branch ORDER BY volume_total DESC, num_cpf_cnpj))::INT AS rank_no,
    num_cpf_cnpj, des_nome_associado, qtd_transacoes, volume_total, (sum(volume_total) OVER branch)::DECIMAL(25, 2) AS branch_volume
FROM totals
WINDOW branch AS (PARTITION BY cod_cooperativa, cod_agencia)
QUALIFY rank_no <= 10
