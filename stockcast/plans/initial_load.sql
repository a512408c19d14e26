-- uses: clean_dataset
-- Rows written per table by a first full load.
SELECT table_name, rows_out AS rows_written, false AS skipped FROM clean_dataset
