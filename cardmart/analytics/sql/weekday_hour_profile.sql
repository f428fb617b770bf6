-- The mean is taken in whole cents, since DuckDB divides decimals as doubles.
WITH totals AS (
    SELECT nom_modalidade, isodow(dat_transacao)::SMALLINT AS num_dia_semana, hour(dat_transacao)::SMALLINT AS num_hora,
        isodow(dat_transacao) >= 6 AS flg_fim_semana, count(*) AS qtd_transacoes, count(vlr_transacao) AS n,
        sum((vlr_transacao * 100)::HUGEINT) AS cents
    FROM fact_rows GROUP BY ALL
)
SELECT * EXCLUDE (n, cents), (cents * 0.01)::DECIMAL(25, 2) AS volume_total,
    (sign(cents) * ((2 * abs(cents) + n) // nullif(2 * n, 0)) * 0.01)::DECIMAL(15, 2) AS ticket_medio
FROM totals
