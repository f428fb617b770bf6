-- The stored branches, dated before all deliveries, and the accepted delivered ones.
SELECT DATE '0001-01-01' AS dat_lote, * FROM stg_agencias
UNION ALL BY NAME
SELECT * EXCLUDE (id_linha)
FROM clean_branches
WHERE length(cod_cooperativa) <= 4 AND cod_agencia BETWEEN -32768 AND 32767
  AND length(des_nome_cooperativa) <= 100 AND length(des_nome_agencia) <= 100
