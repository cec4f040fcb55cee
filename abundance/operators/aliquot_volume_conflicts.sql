-- Aliquots whose rows carry more than one distinct raw volume text.
SELECT site, col_date, al, count(*) AS n_volumes,
       list_sort(list(vol) FILTER (WHERE vol IS NOT NULL)) AS volumes,
       CAST(sum(n) AS BIGINT) AS n_rows
FROM (SELECT site, col_date, al, vol, count(*) AS n FROM cell_counts GROUP BY ALL) t
GROUP BY site, col_date, al
HAVING count(*) > 1
