-- uses: roll_rates
WITH RECURSIVE observed AS (
    SELECT from_state, to_state, sum(loans) / sum(sum(loans)) OVER (PARTITION BY from_state) AS chance
    FROM roll_rates
    WHERE from_state < 4
    GROUP BY from_state, to_state
),
moves AS (
    SELECT * FROM observed
    UNION ALL
    SELECT state, state, 1 FROM range(5) states(state) WHERE state NOT IN (SELECT from_state FROM observed)
),
reach(steps, state, chance) AS (
    SELECT 0, state, CAST(state = 4 AS DOUBLE) FROM range(5) states(state)
    UNION ALL
    SELECT steps + 1, from_state, sum(moves.chance * reach.chance)
    FROM moves JOIN reach ON reach.state = to_state
    WHERE steps < 10
    GROUP BY steps, from_state
)
SELECT loan_id, l.state, 10 - mob AS months_left, balance, chance AS default_probability,
       CAST(balance AS DOUBLE) * chance AS balance_at_risk
FROM loan_months l
JOIN reach ON reach.state = l.state AND steps = 10 - mob
WHERE snapshot_date = DATE '2024-12-01' AND balance > 0
