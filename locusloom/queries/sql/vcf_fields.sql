-- The VCF lines that are records, cut into their fields.
SELECT file_name, line_no, f, string_split(f[8], ';') AS info,
       [split_part(entry, '=', 1) FOR entry IN string_split(f[8], ';')] AS info_keys
FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM vcf_lines WHERE NOT starts_with(line_text, '#'))
WHERE len(f) >= 8 AND regexp_full_match(f[2], '\d{1,18}') AND f[1] <> '' AND f[4] <> ''
