-- One row per panel row and fuel that has a value.
SELECT state, year, month, replace(measure, 'generation_', '') AS fuel, amount
FROM state_month_panel UNPIVOT (amount FOR measure IN (COLUMNS('^generation_')))
