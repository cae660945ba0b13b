-- The one lookup workbook that each run reads.
-- uses: manifest_files
SELECT * FROM manifest_files WHERE route = 'lookup' QUALIFY pos = min(pos) OVER (PARTITION BY run_id)
