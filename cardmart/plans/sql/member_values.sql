-- Every raw member row with cleaned values, and the original row in `raw`.
WITH stripped AS (
    SELECT raw,
        CASE WHEN NOT list_contains(markers, COLUMNS('^(num_cpf|des_)'))
             THEN regexp_replace(COLUMNS('^(num_cpf|des_)'), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') END
    FROM raw_associados AS raw, (FROM missing_markers)
)
SELECT
    raw.dat_lote AS dat_lote,
    num_cpf_cnpj,
    upper(des_nome_associado) AS des_nome_associado,
    CASE WHEN regexp_full_match(raw.dat_associacao, '\d{1,2}/\d{1,2}/\d{4}')
          AND raw.dat_associacao NOT LIKE '%/0000'
         THEN try_strptime(raw.dat_associacao, '%d/%m/%Y')::DATE END AS dat_associacao,
    CASE WHEN regexp_full_match(raw.cod_faixa_renda, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
          AND TRY_CAST(raw.cod_faixa_renda AS DECIMAL(38, 18)) % 1 = 0
         THEN TRY_CAST(TRY_CAST(raw.cod_faixa_renda AS DECIMAL(38, 18)) AS BIGINT) END AS cod_faixa_renda,
    upper(des_faixa_renda) AS des_faixa_renda,
    raw.id_linha AS id_linha,
    raw
FROM stripped
