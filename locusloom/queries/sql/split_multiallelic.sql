-- uses: vcf_records, vcf_info_columns
WITH alleles AS (
    SELECT *, unnest(alternateAlleles) AS written, generate_subscripts(alternateAlleles, 1) AS allele_no FROM vcf_records
), cased AS (
    SELECT *, regexp_full_match(referenceAllele, '[ACGTNacgtn]+') AND regexp_full_match(written, '[ACGTNacgtn]+') AS plain,
           if(plain, upper(referenceAllele), referenceAllele) AS r, if(plain, upper(written), written) AS a,
           if(plain, least(length(r), length(a)), 1) AS shorter
    FROM alleles
), tails AS (
    SELECT *, list_max([n FOR n IN range(shorter) IF right(r, n) = right(a, n)]) AS tail FROM cased
), heads AS (
    SELECT *, list_max([n FOR n IN range(shorter - tail) IF left(r, n) = left(a, n)]) AS head FROM tails
)
SELECT file_name, line_no, allele_no::INTEGER AS allele_no, contigName, start + head AS start,
       r[head + 1:length(r) - tail] AS referenceAllele, a[head + 1:length(a) - tail] AS alternateAllele,
       INFO_AF[allele_no] AS frequency
FROM heads JOIN vcf_info_columns USING (file_name, line_no)
