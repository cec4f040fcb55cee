-- Every copy of each row repeated in all twenty columns.
SELECT c.*, d.dupe_count
FROM cell_counts c
JOIN (
  SELECT site, col_date, al, vol, tot_mag, sp_code, total, al_notes, qaqc, id_date, set_date,
         col_met, id_name, comment, ent_name, ent_notes, ent_date, checked_by, checked_date,
         check_comment, count(*) AS dupe_count
  FROM cell_counts
  GROUP BY ALL
  HAVING count(*) > 1
) d
ON  c.site IS NOT DISTINCT FROM d.site AND c.col_date IS NOT DISTINCT FROM d.col_date
AND c.al IS NOT DISTINCT FROM d.al AND c.vol IS NOT DISTINCT FROM d.vol
AND c.tot_mag IS NOT DISTINCT FROM d.tot_mag AND c.sp_code IS NOT DISTINCT FROM d.sp_code
AND c.total IS NOT DISTINCT FROM d.total AND c.al_notes IS NOT DISTINCT FROM d.al_notes
AND c.qaqc IS NOT DISTINCT FROM d.qaqc AND c.id_date IS NOT DISTINCT FROM d.id_date
AND c.set_date IS NOT DISTINCT FROM d.set_date AND c.col_met IS NOT DISTINCT FROM d.col_met
AND c.id_name IS NOT DISTINCT FROM d.id_name AND c.comment IS NOT DISTINCT FROM d.comment
AND c.ent_name IS NOT DISTINCT FROM d.ent_name AND c.ent_notes IS NOT DISTINCT FROM d.ent_notes
AND c.ent_date IS NOT DISTINCT FROM d.ent_date AND c.checked_by IS NOT DISTINCT FROM d.checked_by
AND c.checked_date IS NOT DISTINCT FROM d.checked_date
AND c.check_comment IS NOT DISTINCT FROM d.check_comment
