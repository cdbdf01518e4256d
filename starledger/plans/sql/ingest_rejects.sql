SELECT file_path, line_no, reason, line FROM cleaned_lines WHERE reason IS NOT NULL
