SELECT raw.dat_transacao AS raw_value, dat_transacao AS cleaned_value, count(*) AS row_count
FROM transaction_values
GROUP BY ALL
