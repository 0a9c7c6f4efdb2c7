-- uses: labelled_features
SELECT CAST(grouping(occupation, credit_mix, frequent_late_payer) AS INTEGER) AS rolled_up,
       occupation, credit_mix, frequent_late_payer, count(*) AS loans,
       count(*) FILTER (label = 1) AS bad_loans, bad_loans / loans AS bad_rate
FROM labelled_features
GROUP BY CUBE (occupation, credit_mix, frequent_late_payer)
HAVING count(*) > 0
