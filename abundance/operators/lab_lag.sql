-- Days from collection to settling and to identification, per row.
SELECT site, col_date,
       CAST(datediff('day', col_date, set_date) AS INTEGER) AS set_lag_days,
       CAST(datediff('day', col_date, id_date) AS INTEGER) AS id_lag_days
FROM cell_counts
