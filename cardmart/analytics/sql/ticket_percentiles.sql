WITH sorted AS (
    SELECT cod_faixa_renda, nom_modalidade, count(*) AS n, list(vlr_transacao ORDER BY vlr_transacao) AS amounts
    FROM fact_rows WHERE vlr_transacao IS NOT NULL GROUP BY ALL
)
SELECT cod_faixa_renda, nom_modalidade, n AS amount_count,
    amounts[(50 * n + 99) // 100] AS p50, amounts[(90 * n + 99) // 100] AS p90, amounts[(99 * n + 99) // 100] AS p99
FROM sorted
