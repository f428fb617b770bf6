WITH statuses AS (
    SELECT as_of_month, num_cpf_cnpj,
        CASE WHEN flg_associado_frequente THEN 'frequent' WHEN qtd_transacoes_3m > 0 THEN 'occasional' ELSE 'inactive' END AS to_status
    FROM member_activity_backfill
),
moves AS (SELECT *, lag(to_status) OVER (PARTITION BY num_cpf_cnpj ORDER BY as_of_month) AS from_status FROM statuses)
SELECT as_of_month, from_status, to_status, count(*) AS member_count,
    count(*) / sum(count(*)) OVER (PARTITION BY as_of_month, from_status) AS share
FROM moves
WHERE from_status IS NOT NULL
GROUP BY 1, 2, 3
