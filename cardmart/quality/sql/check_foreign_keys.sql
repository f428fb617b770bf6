WITH orphans AS (
    SELECT m.dat_lote, 'member_band' AS check_name, m.cod_faixa_renda::VARCHAR AS key_value
    FROM clean_members m
    ANTI JOIN band_versions b ON b.cod_faixa_renda = m.cod_faixa_renda AND b.dat_lote <= m.dat_lote
    WHERE m.cod_faixa_renda IS NOT NULL
    UNION ALL
    SELECT dat_lote, 'transaction_member', num_cpf_cnpj FROM assessed_transactions WHERE contains(reasons, 'unknown_member')
    UNION ALL
    SELECT dat_lote, 'transaction_branch', cod_cooperativa || '/' || cod_agencia
    FROM assessed_transactions WHERE contains(reasons, 'unknown_branch')
)
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL
