-- All staged transactions after the deliveries.
SELECT * FROM stg_transacoes UNION ALL BY NAME SELECT * FROM appended_transactions
