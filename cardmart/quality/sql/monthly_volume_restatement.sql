WITH facts AS (
    SELECT cod_cooperativa, dat_transacao, vlr_transacao, false AS loaded FROM fact_rows
    UNION ALL
    SELECT cod_cooperativa, dat_hora_transacao, vlr_transacao, true FROM described_facts_after_load
)
SELECT cod_cooperativa, date_trunc('month', dat_transacao)::DATE AS month_start,
    count(*) FILTER (NOT loaded) AS count_before, count(*) FILTER (loaded) AS count_after,
    coalesce(sum(vlr_transacao) FILTER (NOT loaded), 0)::DECIMAL(25, 2) AS volume_before,
    coalesce(sum(vlr_transacao) FILTER (loaded), 0)::DECIMAL(25, 2) AS volume_after,
    (volume_after - volume_before)::DECIMAL(25, 2) AS volume_change
FROM facts
GROUP BY 1, 2
HAVING count_before <> count_after
