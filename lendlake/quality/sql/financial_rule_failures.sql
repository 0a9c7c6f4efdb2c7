-- uses: judged_financials
SELECT snapshot_date, verdict.rule AS rule_name, count(*) AS checked_rows,
       count(*) FILTER (verdict.holds IS NULL) AS null_failures,
       count(*) FILTER (NOT verdict.holds) AS range_failures,
       count(*) FILTER (broken = [verdict.rule]) AS sole_failures
FROM (
    SELECT raw.snapshot_date, broken, unnest(verdicts) AS verdict
    FROM judged_financials
    WHERE raw.record_id IS NULL
)
GROUP BY snapshot_date, rule_name
