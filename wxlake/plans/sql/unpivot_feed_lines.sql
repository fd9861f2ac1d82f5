SELECT file_path, line_no, metric, time_text, city, raw FROM cells
