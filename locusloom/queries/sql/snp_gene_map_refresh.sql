-- uses: snp_releases, current_places, distinct_genes
WITH places AS (
    SELECT *, false AS is_new FROM snp_releases WHERE released_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY ID ORDER BY released_at DESC, CH, POS, TAIL) = 1
    UNION ALL SELECT *, true FROM current_places
), entries AS (
    SELECT ID, GID, min(greatest(0, start - POS, TAIL - "end")) FILTER (NOT is_new) AS old_diameter,
           min(greatest(0, start - POS, TAIL - "end")) FILTER (is_new) AS new_diameter
    FROM places JOIN distinct_genes USING (CH)
    WHERE GID IS NOT NULL AND POS >= start - 10000 AND TAIL <= "end" + 10000 GROUP BY ID, GID
)
SELECT ID, GID,
       CASE WHEN old_diameter IS NULL THEN 'insert' WHEN new_diameter IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       old_diameter, new_diameter
FROM entries WHERE old_diameter IS DISTINCT FROM new_diameter
