-- A purchase is reversed by the first refund at which, counting from the purchase on, the amounts cancel out.
WITH events AS (
    SELECT *, abs(vlr_transacao) AS size, row_number() OVER (ORDER BY dat_transacao, vlr_transacao < 0, id_transacao) AS n
    FROM stg_transacoes
    WHERE (num_plastico, -abs(vlr_transacao)) IN (SELECT (num_plastico, vlr_transacao) FROM stg_transacoes)
), balances AS (
    SELECT p.id_transacao AS purchase_id, p.dat_transacao AS purchased_at, e.n,
        sum(e.vlr_transacao) OVER (PARTITION BY p.n ORDER BY e.n) AS balance
    FROM events p JOIN events e USING (num_plastico, size)
    WHERE p.vlr_transacao > 0 AND e.n >= p.n
), reversals AS (
    SELECT purchase_id, purchased_at, min(n) AS n FROM balances WHERE balance = 0 GROUP BY ALL
)
SELECT id_transacao, num_plastico, dat_transacao, vlr_transacao, purchase_id, purchased_at,
    CASE WHEN purchase_id IS NOT NULL THEN 'matched'
        WHEN n IN (SELECT n FROM balances) THEN 'over_refunded'
        ELSE 'no_purchase' END AS status
FROM events LEFT JOIN reversals USING (n)
WHERE vlr_transacao < 0
