-- The stored bands, dated before all deliveries, and the accepted delivered ones.
SELECT DATE '0001-01-01' AS dat_lote, cod_faixa_renda, des_faixa_renda FROM dim_faixa_renda
UNION ALL
SELECT * FROM derive_income_bands WHERE cod_faixa_renda BETWEEN -32768 AND 32767 AND length(des_faixa_renda) <= 50
