WITH pool AS (FROM clean_transactions UNION ALL BY NAME FROM stg_transacoes),
buckets AS (
    SELECT dat_lote, unnest(['amount', 'mode', 'hour', 'weekday']) AS trait, unnest([
        regexp_replace(trunc(vlr_transacao)::BIGINT::VARCHAR, '\d', '9', 'g'),
        CASE WHEN nom_modalidade IN ('CREDITO', 'DEBITO') THEN nom_modalidade END,
        hour(dat_transacao)::VARCHAR,
        isodow(dat_transacao)::VARCHAR
    ]) AS label
    FROM pool
),
shares AS (
    SELECT dat_lote, trait, coalesce(label, 'null') AS bucket, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY dat_lote, trait) AS share
    FROM buckets GROUP BY 1, 2, 3
)
SELECT d.dat_lote, trait, sum(d.n)::BIGINT AS row_count, 1 - sum(least(d.share, coalesce(s.share, 0))) AS drift,
    first(bucket ORDER BY d.share - coalesce(s.share, 0) DESC, bucket) AS grown_bucket
FROM shares d LEFT JOIN (FROM shares WHERE dat_lote IS NULL) s USING (trait, bucket)
WHERE d.dat_lote IS NOT NULL
GROUP BY 1, 2
