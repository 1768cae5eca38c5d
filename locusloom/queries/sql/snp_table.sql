-- uses: snp_releases
SELECT ID, CH, POS, TAIL FROM snp_releases
