SELECT * EXCLUDE (raw) FROM transaction_values
