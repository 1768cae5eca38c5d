-- uses: melt_genotypes
SELECT *, CASE WHEN regexp_full_match(number, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AND isfinite(try_cast(number AS DOUBLE)) THEN try_cast(number AS DOUBLE) END AS value
FROM melt_genotypes
