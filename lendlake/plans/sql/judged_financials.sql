-- uses: financial_records
-- Each landed row as text, as unrounded numbers, and with the verdict of every rule.
WITH numbers AS (
    SELECT financial_records AS raw,
           read_number(COLUMNS(['monthly_inhand_salary', 'num_bank_accounts', 'num_credit_card',
               'interest_rate', 'delay_from_due_date', 'num_credit_inquiries',
               'credit_utilization_ratio', 'total_emi_per_month'])),
           read_number(replace(annual_income, '_', '')) AS annual_income,
           read_number(replace(num_of_loan, '_', '')) AS num_of_loan,
           read_number(replace(num_of_delayed_payment, '_', '')) AS num_of_delayed_payment,
           read_number(replace(changed_credit_limit, '_', '')) AS changed_credit_limit,
           read_number(replace(outstanding_debt, '_', '')) AS outstanding_debt,
           read_number(replace(monthly_balance, '_', '')) AS monthly_balance,
           IF(amount_invested_monthly IS NULL, 0, read_number(replace(amount_invested_monthly, '_', '')))
               AS amount_invested_monthly,
           IF(credit_history_age IS NULL, 0, read_integer(split_part(credit_history_age, ' ', 1)))
               AS credit_history_age
    FROM financial_records
),
ruled AS (
    SELECT *, [
        {rule: 'changed_credit_limit', holds: changed_credit_limit > 0},
        {rule: 'credit_utilization_ratio', holds: credit_utilization_ratio BETWEEN 0 AND 100},
        {rule: 'delay_from_due_date', holds: delay_from_due_date >= 0},
        {rule: 'interest_rate', holds: interest_rate BETWEEN 1 AND 100},
        {rule: 'monthly_balance', holds: monthly_balance >= 0},
        {rule: 'monthly_inhand_salary', holds: monthly_inhand_salary >= 0},
        {rule: 'num_bank_accounts', holds: num_bank_accounts >= 0},
        {rule: 'num_credit_card', holds: num_credit_card >= 0},
        {rule: 'num_credit_inquiries', holds: num_credit_inquiries >= 0},
        {rule: 'num_of_delayed_payment', holds: num_of_delayed_payment >= 0},
        {rule: 'num_of_loan', holds: num_of_loan >= 0}
    ] AS verdicts
    FROM numbers
)
SELECT *, [verdict.rule FOR verdict IN verdicts IF verdict.holds IS NOT TRUE] AS broken
FROM ruled
