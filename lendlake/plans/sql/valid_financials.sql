-- uses: judged_financials
-- Feed rows and late records that pass every rule, typed.
SELECT repair_id(raw.customer_id) AS customer_id,
       CAST(annual_income AS REAL) AS annual_income,
       CAST(monthly_inhand_salary AS REAL) AS monthly_inhand_salary,
       try_cast(trunc(num_bank_accounts) AS INTEGER) AS num_bank_accounts,
       try_cast(trunc(num_credit_card) AS INTEGER) AS num_credit_card,
       CAST(interest_rate AS REAL) AS interest_rate,
       CAST(num_of_loan AS REAL) AS num_of_loan,
       raw.type_of_loan,
       try_cast(trunc(delay_from_due_date) AS INTEGER) AS delay_from_due_date,
       try_cast(trunc(num_of_delayed_payment) AS INTEGER) AS num_of_delayed_payment,
       CAST(changed_credit_limit AS REAL) AS changed_credit_limit,
       CAST(num_credit_inquiries AS REAL) AS num_credit_inquiries,
       raw.credit_mix,
       CAST(outstanding_debt AS REAL) AS outstanding_debt,
       CAST(credit_utilization_ratio AS REAL) AS credit_utilization_ratio,
       credit_history_age,
       raw.payment_of_min_amount,
       CAST(total_emi_per_month AS REAL) AS total_emi_per_month,
       CAST(amount_invested_monthly AS REAL) AS amount_invested_monthly,
       IF(raw.payment_behaviour = '!@9#%8', 'Unknown', raw.payment_behaviour) AS payment_behaviour,
       CAST(monthly_balance AS REAL) AS monthly_balance,
       raw.snapshot_date,
       IF(raw.payment_of_min_amount = 'Yes', 1, 0) AS is_min_payment_only,
       IF(judged_financials.num_of_delayed_payment > 6, 1, 0) AS frequent_late_payer,
       raw.record_id,
       raw.received_at
FROM judged_financials
WHERE len(broken) = 0
