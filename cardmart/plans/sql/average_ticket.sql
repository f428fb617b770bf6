-- The mean is taken in whole cents, since DuckDB divides decimals as doubles.
WITH totals AS (
    SELECT cod_faixa_renda, nom_modalidade, count(*) AS qtd_transacoes, count(vlr_transacao) AS n,
        sum((vlr_transacao * 100)::HUGEINT) AS cents
    FROM fact_rows GROUP BY ALL
)
SELECT des_faixa_renda, nom_modalidade, qtd_transacoes,
    (sign(cents) * ((2 * abs(cents) + n) // nullif(2 * n, 0)) * 0.01)::DECIMAL(15, 2) AS ticket_medio,
    (cents * 0.01)::DECIMAL(25, 2) AS volume_total
FROM totals LEFT JOIN dim_faixa_renda USING (cod_faixa_renda)
