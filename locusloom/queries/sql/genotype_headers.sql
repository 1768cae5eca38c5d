SELECT file_name, string_split(line_text, ',') AS header FROM geno_lines WHERE line_no = 1
