-- uses: subject_dosages, current_places
SELECT ID AS SNP, CH, POS FROM current_places WHERE ID IN (SELECT SNP FROM subject_dosages)
