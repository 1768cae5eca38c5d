-- uses: map_snps_to_genes
SELECT h.*, m.* REPLACE (nullif(CH, '') AS CH, nullif(GID, '') AS GID, nullif(Name, '') AS Name, nullif(Parent, '') AS Parent)
FROM (SELECT nullif(COLUMNS(*), '') FROM hit_list) AS h LEFT JOIN map_snps_to_genes AS m ON snp = ID
