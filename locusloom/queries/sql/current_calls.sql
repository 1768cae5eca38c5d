-- Each subject's latest successful call per SNP.
SELECT ptid AS PTID, snp AS SNP, dosage, called_at FROM panel_calls WHERE ptid IS NOT NULL AND dosage IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ptid, snp ORDER BY called_at DESC, call_id DESC) = 1
