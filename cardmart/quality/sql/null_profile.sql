WITH cells AS (
    SELECT 'associados' AS feed, *
    FROM (SELECT dat_lote, COLUMNS(* EXCLUDE (dat_lote, id_linha)) IS NULL FROM clean_members)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (dat_lote))))
    UNION ALL
    SELECT 'agencias', *
    FROM (SELECT dat_lote, COLUMNS(* EXCLUDE (dat_lote, id_linha)) IS NULL FROM clean_branches)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (dat_lote))))
    UNION ALL
    SELECT 'transacoes', *
    FROM (SELECT dat_lote, COLUMNS(* EXCLUDE (dat_lote)) IS NULL FROM clean_transactions)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (dat_lote))))
)
SELECT dat_lote, feed, column_name, count(*) FILTER (is_null) AS null_count, count(*) AS row_count
FROM cells
GROUP BY ALL
HAVING null_count > 0
