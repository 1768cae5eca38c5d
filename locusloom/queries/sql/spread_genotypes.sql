-- uses: current_calls
SELECT PTID,
       max(dosage) FILTER (SNP = 'rs901') AS rs901,
       max(dosage) FILTER (SNP = 'rs902') AS rs902,
       max(dosage) FILTER (SNP = 'rs903') AS rs903,
       max(dosage) FILTER (SNP = 'rs904') AS rs904,
       max(dosage) FILTER (SNP = 'rs905') AS rs905,
       max(dosage) FILTER (SNP = 'rs906') AS rs906,
       max(dosage) FILTER (SNP = 'rs907') AS rs907,
       max(dosage) FILTER (SNP = 'rs908') AS rs908,
       max(dosage) FILTER (SNP = 'rs909') AS rs909,
       max(dosage) FILTER (SNP = 'rs910') AS rs910,
       max(dosage) FILTER (SNP = 'rs911') AS rs911,
       max(dosage) FILTER (SNP = 'rs912') AS rs912
FROM (SELECT DISTINCT ptid AS PTID FROM panel_calls WHERE ptid IS NOT NULL) LEFT JOIN current_calls USING (PTID)
GROUP BY PTID
