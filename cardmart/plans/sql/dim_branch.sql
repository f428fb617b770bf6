WITH keyed AS (
    SELECT b.*, s.cod_agencia IS NOT NULL AS was_stored,
        row_number() OVER (ORDER BY s.cod_agencia IS NULL, b.cod_cooperativa, b.cod_agencia) AS sk_agencia
    FROM load_branches b LEFT JOIN stg_agencias s USING (cod_cooperativa, cod_agencia)
)
SELECT sk_agencia, CASE WHEN was_stored THEN sk_agencia END AS sk_first_run, * EXCLUDE (sk_agencia, was_stored),
    if(was_stored, TIMESTAMP '2026-01-15', TIMESTAMP '2026-01-16') AS dat_carga
FROM keyed
