-- The texts that profiling counts as missing.
SELECT unnest(['', '#N/A N/A', '#N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN',
               '-NaN', '-nan', 'NaN', 'nan', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None']) AS text
