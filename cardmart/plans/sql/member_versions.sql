-- The stored members, dated before all deliveries, and the accepted delivered ones.
SELECT DATE '0001-01-01' AS dat_lote, * FROM stg_associados
UNION ALL BY NAME
SELECT * EXCLUDE (des_faixa_renda, id_linha)
FROM clean_members m
WHERE length(num_cpf_cnpj) <= 64 AND length(des_nome_associado) <= 100
  AND (cod_faixa_renda IS NULL
       OR EXISTS (FROM band_versions b WHERE b.cod_faixa_renda = m.cod_faixa_renda AND b.dat_lote <= m.dat_lote))
