WITH purchases AS (FROM stg_transacoes WHERE vlr_transacao > 0),
habits AS (
    SELECT num_cpf_cnpj, list(vlr_transacao ORDER BY vlr_transacao)[(count(*) + 1) // 2] AS median_amount, count(*) AS amount_count
    FROM purchases GROUP BY 1
)
SELECT id_transacao, num_cpf_cnpj, dat_transacao, vlr_transacao, median_amount, amount_count
FROM purchases JOIN habits USING (num_cpf_cnpj)
WHERE amount_count >= 10 AND vlr_transacao > 20 * median_amount
