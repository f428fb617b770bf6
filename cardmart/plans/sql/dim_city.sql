WITH cities AS (
    SELECT nom_cidade_estabelecimento, min(if(dat_lote IS NULL, 1, 2)) AS run_no
    FROM loaded_transactions WHERE nom_cidade_estabelecimento IS NOT NULL GROUP BY 1
),
keyed AS (SELECT *, row_number() OVER (ORDER BY run_no, nom_cidade_estabelecimento) AS sk_localidade FROM cities)
SELECT sk_localidade, CASE WHEN run_no = 1 THEN sk_localidade END AS sk_first_run, nom_cidade_estabelecimento, run_no
FROM keyed
