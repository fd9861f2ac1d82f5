SELECT file_path, line_no, metric, city, raw, reason FROM checked WHERE reason IS NOT NULL
