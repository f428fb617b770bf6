SELECT quarter(dat_transacao)::SMALLINT AS num_trimestre, nom_cidade_estabelecimento, count(*) AS qtd_transacoes,
    sum(vlr_transacao)::DECIMAL(25, 2) AS volume_total, count(DISTINCT num_cpf_cnpj) AS member_count,
    count(DISTINCT cod_cooperativa) AS cooperative_count,
    count(*) / sum(count(*)) OVER (PARTITION BY num_trimestre) AS transaction_share
FROM fact_rows
GROUP BY 1, 2
