-- Every raw transaction with cleaned values, and the original row in `raw`.
WITH stripped AS (
    SELECT raw,
        CASE WHEN NOT list_contains(markers, cod_cooperativa) THEN cod_cooperativa END AS code,
        replace(replace(vlr_transacao, '.', ''), ',', '.') AS amount,
        CASE WHEN NOT list_contains(markers, COLUMNS('^(num_cpf|nom_)'))
             THEN regexp_replace(COLUMNS('^(num_cpf|nom_)'), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') END,
        CASE WHEN regexp_full_match(COLUMNS('agencia|conta|plastico'), '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
              AND TRY_CAST(COLUMNS('agencia|conta|plastico') AS DECIMAL(38, 18)) % 1 = 0
             THEN TRY_CAST(TRY_CAST(COLUMNS('agencia|conta|plastico') AS DECIMAL(38, 18)) AS BIGINT) END
    FROM raw_transacoes AS raw, (FROM missing_markers)
)
SELECT
    raw.dat_lote AS dat_lote,
    num_cpf_cnpj,
    CASE WHEN length(code) >= 4 THEN code
         WHEN code[1] IN ('+', '-') THEN code[1] || lpad(code[2:], 3, '0')
         ELSE lpad(code, 4, '0') END AS cod_cooperativa,
    cod_agencia,
    cod_conta,
    num_plastico,
    CASE WHEN regexp_full_match(raw.dat_transacao, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
          AND raw.dat_transacao NOT LIKE '%/0000 %'
         THEN try_strptime(raw.dat_transacao, '%d/%m/%Y %H:%M:%S') END AS dat_transacao,
    CASE WHEN regexp_full_match(amount, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
         THEN TRY_CAST(round(TRY_CAST(amount AS DECIMAL(38, 18)), 2) AS DECIMAL(15, 2)) END AS vlr_transacao,
    CASE WHEN upper(nom_modalidade) IN ('CRÉDITO', 'CREDITO') THEN 'CREDITO'
         WHEN upper(nom_modalidade) IN ('DÉBITO', 'DEBITO') THEN 'DEBITO' END AS nom_modalidade,
    upper(nom_cidade_estabelecimento) AS nom_cidade_estabelecimento,
    raw
FROM stripped
