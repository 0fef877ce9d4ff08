SELECT time_bucket, pct_index, count(*) AS n, count(*) FILTER (rose) AS sum_yes, sum_yes / n AS prob_yes
FROM ${lookup_observations}
GROUP BY time_bucket, pct_index
