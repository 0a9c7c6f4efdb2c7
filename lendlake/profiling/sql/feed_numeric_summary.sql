-- uses: filled_cells
SELECT feed, column_name, count(*) AS value_count, avg(number) AS mean, stddev_samp(number) AS std,
       min(number) AS min_value, quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
       quantile_cont(number, 0.75) AS p75, max(number) AS max_value
FROM filled_cells
GROUP BY feed, column_name
HAVING count(number) = count(*)
