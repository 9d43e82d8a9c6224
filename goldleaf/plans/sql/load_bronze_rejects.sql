-- with: staged_lines
-- Landed data lines that cannot become typed raw rows, with the first reason.
SELECT file_path, line_no, line, reason FROM staged_lines WHERE reason IS NOT NULL
