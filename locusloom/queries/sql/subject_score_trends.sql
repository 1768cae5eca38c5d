-- uses: typed_visits
SELECT PTID, count(*) AS n_visits, min(exam_day) AS first_date, max(exam_day) AS last_date,
       arg_min(MMSE, exam_day) AS first_score, arg_max(MMSE, exam_day) AS last_score,
       CASE WHEN count(*) > 1 THEN regr_slope(MMSE, (exam_day - DATE '2020-01-01') / 365.25) END AS yearly_change
FROM (
    FROM typed_visits WHERE PTID IS NOT NULL AND MMSE IS NOT NULL AND exam_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY PTID, exam_day ORDER BY entered_at DESC, row_id DESC) = 1
)
GROUP BY PTID
