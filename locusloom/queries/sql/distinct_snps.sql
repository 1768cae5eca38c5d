-- uses: snp_releases
SELECT DISTINCT ID, CH, POS, TAIL AS Finish FROM snp_releases
