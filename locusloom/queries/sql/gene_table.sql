-- uses: gff_features
SELECT seqId || '_' || start || '_' || "end" AS LID,
       coalesce(string_split(f.ID, ':')[2], string_split(one_parent, ':')[2], Name) AS ID, Name, source,
       CASE WHEN type = 'exon' THEN 'exon' WHEN type = 'biological_region' THEN 'region'
            WHEN type IN ('three_prime_UTR', 'five_prime_UTR') THEN 'UTR' ELSE string_split(f.ID, ':')[1] END AS type,
       seqId, start, "end", strand, one_parent AS Parent
FROM (SELECT *, unnest(coalesce(Parent, [NULL])) AS one_parent FROM gff_features WHERE source <> 'GRCh38') AS f
