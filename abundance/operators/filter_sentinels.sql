-- Rows whose raw volume and magnification texts are known (exact comparison).
SELECT site, col_date, al, vol, tot_mag, sp_code, total, al_notes, qaqc
FROM cell_counts
WHERE vol IS NOT NULL AND vol <> '??' AND tot_mag IS NOT NULL AND tot_mag <> '400x'
