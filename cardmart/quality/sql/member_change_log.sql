SELECT n.dat_lote, n.num_cpf_cnpj, if(o.dat_lote IS NULL, 'insert', 'update') AS change_type,
    o.des_nome_associado AS old_name, n.des_nome_associado AS new_name,
    o.dat_associacao AS old_join_date, n.dat_associacao AS new_join_date,
    o.cod_faixa_renda AS old_band, n.cod_faixa_renda AS new_band
FROM member_versions n
ASOF LEFT JOIN member_versions o ON n.num_cpf_cnpj = o.num_cpf_cnpj AND n.dat_lote > o.dat_lote
WHERE n.dat_lote > DATE '0001-01-01'
  AND (old_name IS DISTINCT FROM new_name OR old_join_date IS DISTINCT FROM new_join_date OR old_band IS DISTINCT FROM new_band)
