WITH cells AS (
    SELECT 'associados' AS feed, *
    FROM (SELECT dat_lote, cod_faixa_renda IS NOT NULL AS has_band, COLUMNS(* EXCLUDE (dat_lote, id_linha))::VARCHAR FROM clean_members)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dat_lote, has_band))))
    UNION ALL
    SELECT 'agencias', *
    FROM (SELECT dat_lote, false AS has_band, COLUMNS(* EXCLUDE (dat_lote, id_linha))::VARCHAR FROM clean_branches)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dat_lote, has_band))))
    UNION ALL
    SELECT 'transacoes', *
    FROM (SELECT dat_lote, false AS has_band, COLUMNS(* EXCLUDE (dat_lote))::VARCHAR FROM clean_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dat_lote, has_band))))
),
rules(column_name, required, max_length, magnitude) AS (
    VALUES ('num_cpf_cnpj', true, 64, NULL), ('des_nome_associado', true, 100, NULL), ('cod_faixa_renda', false, NULL, 32768),
        ('des_faixa_renda', NULL, 50, NULL), ('cod_cooperativa', true, 4, NULL), ('des_nome_cooperativa', true, 100, NULL),
        ('cod_agencia', true, NULL, 32768), ('des_nome_agencia', true, 100, NULL), ('cod_conta', true, NULL, 2147483648),
        ('num_plastico', true, NULL, NULL), ('dat_transacao', true, NULL, NULL), ('nom_cidade_estabelecimento', false, 100, NULL)
)
SELECT dat_lote, feed, column_name,
    CASE WHEN cell IS NULL AND coalesce(required, has_band) THEN 'not_null'
         WHEN length(cell) > max_length THEN 'max_length'
         WHEN TRY_CAST(cell AS BIGINT) NOT BETWEEN -magnitude AND magnitude - 1 THEN 'int_range' END AS rule_name,
    count(*) AS row_count
FROM cells JOIN rules USING (column_name)
GROUP BY 1, 2, 3, 4
HAVING rule_name IS NOT NULL
