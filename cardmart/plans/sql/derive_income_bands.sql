SELECT DISTINCT dat_lote, cod_faixa_renda, des_faixa_renda
FROM clean_members
WHERE cod_faixa_renda IS NOT NULL
