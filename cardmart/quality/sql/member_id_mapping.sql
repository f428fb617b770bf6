SELECT raw.num_cpf_cnpj AS raw_value, num_cpf_cnpj AS cleaned_value, count(*) AS row_count
FROM transaction_values
GROUP BY ALL
