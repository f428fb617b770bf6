WITH pool AS (
    SELECT * FROM stg_transacoes
    UNION ALL BY NAME
    SELECT * FROM clean_transactions WHERE COLUMNS('num_cpf_cnpj|cod_cooperativa|cod_agencia|dat_transacao') IS NOT NULL
)
SELECT * EXCLUDE (id_transacao, dat_lote), count(id_transacao) AS stored_count, count(dat_lote) AS feed_count,
    count(DISTINCT dat_lote) AS delivery_count, min(id_transacao) AS first_id
FROM pool
GROUP BY ALL
HAVING count(*) > 1
