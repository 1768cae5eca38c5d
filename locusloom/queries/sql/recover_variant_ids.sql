-- uses: vcf_records
WITH bank AS (
    SELECT *, CASE WHEN snp_ids NOT IN ('', '.') THEN string_split(snp_ids, ';') ELSE [] END AS ids,
           CASE WHEN upper(alt_alleles) NOT IN ('', '.') THEN string_split(upper(alt_alleles), ',') ELSE [] END AS alts
    FROM snp_bank
)
SELECT file_name, line_no, contigName, start, list_sort(list_distinct(flatten(list(ids)))) AS ids, count(pos) = 0 AS novel
FROM vcf_records
LEFT JOIN bank ON regexp_replace(chrom, '^chr', '') = regexp_replace(contigName, '^chr', '') AND pos = start + 1
    AND upper(ref_allele) = upper(referenceAllele) AND list_has_any(alts, [upper(x) FOR x IN alternateAlleles])
WHERE len(names) = 0 GROUP BY file_name, line_no, contigName, start
