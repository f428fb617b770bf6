WITH marked AS (SELECT *, num_cpf_cnpj IN (SELECT num_cpf_cnpj FROM stg_associados) AS was_stored FROM load_members),
keyed AS (SELECT *, row_number() OVER (ORDER BY was_stored DESC, num_cpf_cnpj) AS sk_associado FROM marked)
SELECT sk_associado, CASE WHEN was_stored THEN sk_associado END AS sk_first_run,
    num_cpf_cnpj, des_nome_associado, dat_associacao, cod_faixa_renda, des_faixa_renda,
    if(was_stored, TIMESTAMP '2026-01-15', TIMESTAMP '2026-01-16') AS dat_carga
FROM keyed LEFT JOIN load_income_bands USING (cod_faixa_renda)
