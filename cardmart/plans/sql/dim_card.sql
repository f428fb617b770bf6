WITH cards AS (
    SELECT num_plastico, first(cod_conta ORDER BY dat_transacao DESC, cod_conta DESC) AS cod_conta,
        bool_or(dat_lote IS NULL) AS was_stored
    FROM loaded_transactions GROUP BY 1
),
keyed AS (SELECT *, row_number() OVER (ORDER BY was_stored DESC, num_plastico) AS sk_cartao FROM cards)
SELECT sk_cartao, CASE WHEN was_stored THEN sk_cartao END AS sk_first_run, num_plastico, cod_conta,
    if(was_stored, TIMESTAMP '2026-01-15', TIMESTAMP '2026-01-16') AS dat_carga
FROM keyed
