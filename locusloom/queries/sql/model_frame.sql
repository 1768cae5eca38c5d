-- uses: typed_visits, spread_genotypes
SELECT row_id, PTID, MMSE, MMSE_bl, PTEDUCAT, AGE, g.* EXCLUDE (PTID)
FROM typed_visits JOIN spread_genotypes AS g USING (PTID) WHERE has_outcome
