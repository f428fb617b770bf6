-- Every cleaned transaction with the days on which its parents became known, and the reasons to refuse it.
SELECT t.*, m.since AS member_since, b.since AS branch_since,
    concat_ws(',',
        CASE WHEN t.num_cpf_cnpj IS NULL OR t.cod_cooperativa IS NULL OR t.cod_agencia IS NULL OR dat_transacao IS NULL
             THEN 'null_key' END,
        CASE WHEN cod_conta IS NULL OR cod_conta NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_account' END,
        CASE WHEN num_plastico IS NULL THEN 'null_card' END,
        CASE WHEN length(nom_cidade_estabelecimento) > 100 THEN 'long_city' END,
        CASE WHEN t.num_cpf_cnpj IS NOT NULL AND (m.since IS NULL OR m.since > dat_lote) THEN 'unknown_member' END,
        CASE WHEN t.cod_cooperativa IS NOT NULL AND t.cod_agencia IS NOT NULL AND (b.since IS NULL OR b.since > dat_lote)
             THEN 'unknown_branch' END
    ) AS reasons
FROM transaction_values t
LEFT JOIN (SELECT num_cpf_cnpj, min(dat_lote) AS since FROM member_versions GROUP BY ALL) m USING (num_cpf_cnpj)
LEFT JOIN (SELECT cod_cooperativa, cod_agencia, min(dat_lote) AS since FROM branch_versions GROUP BY ALL) b
    USING (cod_cooperativa, cod_agencia)
