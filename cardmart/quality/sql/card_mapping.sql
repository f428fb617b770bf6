SELECT raw.num_plastico AS raw_value, num_plastico AS cleaned_value, count(*) AS row_count
FROM transaction_values
GROUP BY ALL
