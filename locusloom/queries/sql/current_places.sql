-- uses: snp_releases
SELECT * FROM snp_releases QUALIFY row_number() OVER (PARTITION BY ID ORDER BY released_at DESC, CH, POS, TAIL) = 1
