-- Every raw branch row with cleaned values, and the original row in `raw`.
WITH stripped AS (
    SELECT raw,
        CASE WHEN NOT list_contains(markers, cod_cooperativa) THEN cod_cooperativa END AS code,
        CASE WHEN NOT list_contains(markers, COLUMNS('^des_'))
             THEN upper(regexp_replace(COLUMNS('^des_'), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) END
    FROM raw_agencias AS raw, (FROM missing_markers)
)
SELECT
    raw.dat_lote AS dat_lote,
    CASE WHEN length(code) >= 4 THEN code
         WHEN code[1] IN ('+', '-') THEN code[1] || lpad(code[2:], 3, '0')
         ELSE lpad(code, 4, '0') END AS cod_cooperativa,
    des_nome_cooperativa,
    CASE WHEN regexp_full_match(raw.cod_agencia, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
          AND TRY_CAST(raw.cod_agencia AS DECIMAL(38, 18)) % 1 = 0
         THEN TRY_CAST(TRY_CAST(raw.cod_agencia AS DECIMAL(38, 18)) AS BIGINT) END AS cod_agencia,
    des_nome_agencia,
    raw.id_linha AS id_linha,
    raw
FROM stripped
