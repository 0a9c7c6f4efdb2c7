-- uses: feature_store_backfill
-- Every numeric cell of the feature store, nulls included, with the number of its row.
SELECT * FROM (
    SELECT row_number() OVER () AS row_no,
           COLUMNS(* EXCLUDE (customer_id, snapshot_date, type_of_loan, credit_mix, payment_of_min_amount,
                              payment_behaviour, occupation))::DOUBLE
    FROM feature_store_backfill
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_no))))
