WITH states AS (
    SELECT *, NULL::TIMESTAMP AS since FROM stg_associados
    UNION ALL
    SELECT num_cpf_cnpj, new_name, new_join_date, new_band, dat_lote FROM member_change_log
), versions AS (
    SELECT *, (row_number() OVER in_order)::INT AS version_no, lead(since) OVER in_order AS valid_to,
        first_value(cod_faixa_renda) OVER (PARTITION BY num_cpf_cnpj ORDER BY since DESC NULLS LAST) AS current_band
    FROM states
    WINDOW in_order AS (PARTITION BY num_cpf_cnpj ORDER BY since NULLS FIRST)
)
SELECT t.num_cpf_cnpj, num_plastico, dat_transacao, vlr_transacao, version_no,
    if(version_no > 1, since, NULL) AS valid_from, valid_to,
    des_nome_associado, dat_associacao, cod_faixa_renda, current_band
FROM loaded_transactions t
LEFT JOIN versions v ON t.num_cpf_cnpj = v.num_cpf_cnpj
    AND dat_transacao >= if(version_no > 1, since, '-infinity') AND dat_transacao < coalesce(valid_to, 'infinity')
