SELECT raw.dat_associacao AS raw_value, dat_associacao AS cleaned_value, count(*) AS row_count
FROM member_values
GROUP BY ALL
