SELECT raw.nom_modalidade AS raw_value, nom_modalidade AS cleaned_value, count(*) AS row_count
FROM transaction_values
GROUP BY ALL
