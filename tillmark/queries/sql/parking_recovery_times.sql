SELECT date_trunc('month', parked_at)::DATE AS parked_month, count(*) AS parked_count,
       count(*) FILTER (is_resolved) AS resolved_count, count(*) FILTER (is_resolved IS NOT TRUE) AS open_count,
       avg(wait) AS mean_wait_days, median(wait) AS median_wait_days, max(wait) AS max_wait_days
FROM (
    SELECT *, if(is_resolved AND resolved_at >= parked_at, (epoch_us(resolved_at) - epoch_us(parked_at)) / 86400e6, NULL)
        AS wait
    FROM prior_parked_sales
)
GROUP BY ALL
