SELECT raw.vlr_transacao AS raw_value, vlr_transacao AS cleaned_value, count(*) AS row_count
FROM transaction_values
GROUP BY ALL
