SELECT raw.cod_cooperativa AS raw_value, cod_cooperativa AS cleaned_value, count(*) AS row_count
FROM transaction_values
GROUP BY ALL
