-- Species entered more than once in an aliquot, and how many rows are exact copies.
SELECT site, col_date, al, sp_code, CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_exact_copies
FROM (
  SELECT site, col_date, al,
         CASE WHEN sp_code = round(sp_code) THEN CAST(TRY_CAST(sp_code AS BIGINT) AS VARCHAR)
              ELSE CAST(sp_code AS VARCHAR) END AS sp_code,
         count(*) AS copies
  FROM cell_counts
  GROUP BY site, col_date, al, sp_code, vol, tot_mag, total, al_notes, qaqc, id_date, set_date,
           col_met, id_name, comment, ent_name, ent_notes, ent_date, checked_by, checked_date,
           check_comment
) t
GROUP BY site, col_date, al, sp_code
HAVING sum(copies) > 1
