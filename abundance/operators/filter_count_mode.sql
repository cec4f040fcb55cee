-- Diversity (flag 0 or 2) and single-species (flag 1) count rows.
SELECT site, col_date, al, vol, tot_mag, sp_code, total, al_notes, qaqc,
       CASE WHEN al_notes IN (0, 2) THEN 'diversity' ELSE 'single' END AS mode
FROM cell_counts
WHERE al_notes IN (0, 1, 2)
