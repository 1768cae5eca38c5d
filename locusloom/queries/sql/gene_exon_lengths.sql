-- uses: gff_features
WITH links AS (
    SELECT *, unnest(Parent) AS one_parent FROM gff_features
), transcripts AS (
    SELECT DISTINCT one_parent AS gene, ID AS transcript FROM links WHERE ID IS NOT NULL
), exons AS (
    SELECT DISTINCT gene, seqId, start, "end" FROM transcripts JOIN links ON one_parent = transcript
    WHERE type = 'exon' AND seqId IS NOT NULL AND start < "end"
), stretches AS (
    SELECT *, lead(edge) OVER (PARTITION BY gene, seqId ORDER BY edge) - edge AS bases
    FROM (SELECT DISTINCT gene, seqId, unnest([start, "end"]) AS edge FROM exons)
), covered AS (
    FROM stretches AS s WHERE EXISTS (FROM exons AS e WHERE e.gene = s.gene AND e.seqId = s.seqId AND start <= edge AND edge < "end")
)
SELECT gene_id, (SELECT count(*) FROM transcripts WHERE gene = gene_id) AS n_transcripts,
       (SELECT count(*) FROM exons WHERE gene = gene_id) AS n_exons,
       (SELECT coalesce(sum(bases), 0)::BIGINT FROM covered WHERE gene = gene_id) AS exonic_bases
FROM (SELECT DISTINCT ID AS gene_id FROM gff_features WHERE starts_with(ID, 'gene:'))
