WITH years AS (SELECT 2025 AS y UNION SELECT year(dat_transacao) FROM stg_transacoes),
days AS (SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS d FROM years),
keyed AS (SELECT d, row_number() OVER (ORDER BY year(d) <> 2025, d) AS sk_tempo FROM days)
SELECT sk_tempo, CASE WHEN year(d) = 2025 THEN sk_tempo END AS sk_first_run, d AS dat_completa,
    year(d)::SMALLINT AS num_ano, ((month(d) + 5) // 6)::SMALLINT AS num_semestre, quarter(d)::SMALLINT AS num_trimestre,
    month(d)::SMALLINT AS num_mes, monthname(d) AS des_mes, weekofyear(d)::SMALLINT AS num_semana_ano,
    day(d)::SMALLINT AS num_dia_mes, isodow(d)::SMALLINT AS num_dia_semana, dayname(d) AS des_dia_semana,
    isodow(d) >= 6 AS flg_fim_semana
FROM keyed
