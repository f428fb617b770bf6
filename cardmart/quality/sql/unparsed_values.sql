WITH lost(feed, column_name, cell) AS (
    SELECT 'associados', 'dat_associacao', raw.dat_associacao FROM member_values WHERE dat_associacao IS NULL
    UNION ALL SELECT 'associados', 'cod_faixa_renda', raw.cod_faixa_renda FROM member_values WHERE cod_faixa_renda IS NULL
    UNION ALL SELECT 'agencias', 'cod_agencia', raw.cod_agencia FROM branch_values WHERE cod_agencia IS NULL
    UNION ALL SELECT 'transacoes', 'cod_agencia', raw.cod_agencia FROM transaction_values WHERE cod_agencia IS NULL
    UNION ALL SELECT 'transacoes', 'cod_conta', raw.cod_conta FROM transaction_values WHERE cod_conta IS NULL
    UNION ALL SELECT 'transacoes', 'num_plastico', raw.num_plastico FROM transaction_values WHERE num_plastico IS NULL
    UNION ALL SELECT 'transacoes', 'dat_transacao', raw.dat_transacao FROM transaction_values WHERE dat_transacao IS NULL
    UNION ALL SELECT 'transacoes', 'vlr_transacao', raw.vlr_transacao FROM transaction_values WHERE vlr_transacao IS NULL
    UNION ALL SELECT 'transacoes', 'nom_modalidade', raw.nom_modalidade FROM transaction_values WHERE nom_modalidade IS NULL
)
SELECT feed, column_name, regexp_replace(regexp_replace(cell, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
    count(*) AS row_count, min(cell) AS example
FROM lost
WHERE cell NOT IN (SELECT unnest(markers) FROM missing_markers)
GROUP BY ALL
