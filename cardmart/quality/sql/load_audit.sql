WITH tally AS (
    SELECT dat_lote, 'associados' AS feed, 'read' AS step FROM raw_associados
    UNION ALL SELECT dat_lote, 'associados', 'kept' FROM clean_members
    UNION ALL SELECT dat_lote, 'associados', 'loaded' FROM member_versions
    UNION ALL SELECT dat_lote, 'agencias', 'read' FROM raw_agencias
    UNION ALL SELECT dat_lote, 'agencias', 'kept' FROM clean_branches
    UNION ALL SELECT dat_lote, 'agencias', 'loaded' FROM branch_versions
    UNION ALL
    SELECT dat_lote, 'transacoes', unnest([
        'read', 'kept',
        CASE WHEN reasons = '' THEN 'loaded' WHEN contains(reasons, 'null_key') THEN 'dropped' END,
        CASE WHEN nom_modalidade IS NULL THEN 'invalid' END
    ])
    FROM assessed_transactions
)
SELECT dat_lote, feed,
    count(*) FILTER (step = 'read') AS rows_read,
    count(*) FILTER (step = 'read') - count(*) FILTER (step = 'kept') AS duplicates_removed,
    count(*) FILTER (step = 'dropped') AS rows_dropped,
    count(*) FILTER (step = 'kept') - count(*) FILTER (step IN ('dropped', 'loaded')) AS rows_rejected,
    count(*) FILTER (step = 'loaded') AS rows_loaded,
    count(*) FILTER (step = 'invalid') AS invalid_modes
FROM tally
GROUP BY ALL
HAVING rows_read > 0
