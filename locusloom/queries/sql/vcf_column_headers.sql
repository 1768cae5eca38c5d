-- Each VCF file's first #CHROM line, cut into its fields.
SELECT file_name, string_split(arg_min(line_text, line_no), chr(9)) AS header
FROM vcf_lines WHERE starts_with(line_text, '#CHROM') GROUP BY file_name
