-- uses: typed_visits
SELECT site, date_trunc('week', make_timestamp(epoch_us(entered_at)))::DATE AS week_start, count(*) AS n_visits,
       count(PTID) FILTER (complete) AS n_complete, avg(MMSE) FILTER (complete AND PTID IS NOT NULL) AS mean_score
FROM typed_visits GROUP BY ALL
