-- The legacy sheet under clean column names (already clean here).
SELECT site, col_date, al, vol, tot_mag, sp_code, total, al_notes, qaqc, id_date, comment
FROM legacy_sheet
