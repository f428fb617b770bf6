WITH words AS (
    SELECT num_cpf_cnpj, des_nome_associado, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(des_nome_associado, ' ') AS parts FROM stg_associados)
),
vocabulary AS (
    SELECT word AS spelling, regexp_replace(word, '[^\x00-\x7F]', '?', 'g') AS damaged, count(*) AS uses
    FROM words WHERE NOT contains(word, '?') GROUP BY ALL
),
best AS (SELECT DISTINCT ON (damaged) * FROM vocabulary WHERE contains(damaged, '?') ORDER BY uses DESC, spelling)
SELECT num_cpf_cnpj, des_nome_associado, string_agg(coalesce(spelling, word), ' ' ORDER BY place) AS repaired_name,
    count(spelling)::INT AS words_repaired, (count(*) FILTER (spelling IS NULL AND contains(word, '?')))::INT AS words_left
FROM words LEFT JOIN best ON damaged = word
WHERE contains(des_nome_associado, '?')
GROUP BY ALL
