WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY num_plastico ORDER BY dat_transacao, cod_conta, id_transacao)
        - row_number() OVER (PARTITION BY num_plastico, cod_conta ORDER BY dat_transacao, id_transacao) AS run
    FROM stg_transacoes
),
spells AS (
    SELECT num_plastico, cod_conta, min(dat_transacao) AS valid_from, count(*) AS qtd_transacoes
    FROM runs GROUP BY num_plastico, cod_conta, run
)
SELECT num_plastico, row_number() OVER w AS spell_no, cod_conta, valid_from, lead(valid_from) OVER w AS valid_to, qtd_transacoes
FROM spells
WINDOW w AS (PARTITION BY num_plastico ORDER BY valid_from, cod_conta)
