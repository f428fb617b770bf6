SELECT raw.nom_cidade_estabelecimento AS raw_value, nom_cidade_estabelecimento AS cleaned_value, count(*) AS row_count
FROM transaction_values
GROUP BY ALL
