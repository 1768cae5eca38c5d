-- uses: distinct_genes
WITH spans AS (
    SELECT CH, greatest(0, start - 10000) AS low, "end" + 10000 AS high FROM distinct_genes
    WHERE CH IS NOT NULL AND start < "end"
), starts AS (
    SELECT DISTINCT CH, low AS region_start FROM spans AS s
    WHERE NOT EXISTS (FROM spans AS t WHERE t.CH = s.CH AND t.low < s.low AND t.high >= s.low)
)
SELECT spans.CH, region_start, max(high) AS region_end, count(*) AS n_genes
FROM spans ASOF JOIN starts ON spans.CH = starts.CH AND low >= region_start GROUP BY ALL
