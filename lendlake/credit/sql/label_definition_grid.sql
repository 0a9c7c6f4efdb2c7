-- uses: silver_loans
WITH completed AS (SELECT * FROM silver_loans WHERE loan_start_date < DATE '2024-01-01'),
endings AS (SELECT loan_id, max(dpd) >= 30 AS ends_bad FROM completed WHERE installment_num = 10 GROUP BY loan_id),
covered AS (SELECT loan_id, mob, ends_bad, max(dpd) AS dpd FROM completed JOIN endings USING (loan_id) GROUP BY ALL),
candidates AS (SELECT dpd_threshold, unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS mob FROM unnest([30, 60, 90]) t(dpd_threshold))
SELECT dpd_threshold, mob,
       count(*) FILTER (dpd >= dpd_threshold AND ends_bad) AS true_positives,
       count(*) FILTER (dpd >= dpd_threshold AND NOT ends_bad) AS false_positives,
       count(*) FILTER (dpd < dpd_threshold AND ends_bad) AS false_negatives,
       count(*) FILTER (dpd < dpd_threshold AND NOT ends_bad) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM candidates LEFT JOIN covered USING (mob)
GROUP BY dpd_threshold, mob
