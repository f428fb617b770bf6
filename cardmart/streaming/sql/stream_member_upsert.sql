SELECT * FROM load_members LEFT JOIN load_income_bands USING (cod_faixa_renda)
