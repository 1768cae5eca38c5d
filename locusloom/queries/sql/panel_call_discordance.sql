SELECT snp, count(DISTINCT call_id) AS n_calls, count(DISTINCT call_id) FILTER (dosage IS NULL) AS n_failed,
       count(DISTINCT ptid) FILTER (successes > 1) AS n_retyped, count(DISTINCT ptid) FILTER (readings > 1) AS n_discordant,
       n_discordant / nullif(n_retyped, 0) AS discordance
FROM (
    SELECT *, count(DISTINCT call_id) FILTER (dosage IS NOT NULL) OVER own AS successes,
           count(DISTINCT dosage) OVER own AS readings
    FROM panel_calls WINDOW own AS (PARTITION BY snp, ptid)
)
GROUP BY snp
