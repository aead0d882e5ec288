SELECT
    outlet AS outlet_name,
    written[3] AS separator,
    count(*) FILTER (a BETWEEN 13 AND 31 AND b BETWEEN 1 AND 12) AS day_first,
    count(*) FILTER (b BETWEEN 13 AND 31 AND a BETWEEN 1 AND 12) AS month_first,
    count(*) FILTER (a BETWEEN 1 AND 12 AND b BETWEEN 1 AND 12) AS ambiguous,
    count(*) - day_first - month_first - ambiguous AS impossible,
    ['undecided', 'day_first', 'month_first', 'mixed'][1 + sign(day_first) + 2 * sign(month_first)] AS verdict
FROM (
    SELECT
        $strip(outlet_name) AS outlet,
        $strip(transaction_date) AS written,
        try_cast(written[1:2] AS INTEGER) AS a,
        try_cast(written[4:5] AS INTEGER) AS b
    FROM raw_pos_transactions
)
WHERE regexp_full_match(written, '\d\d/\d\d/\d{4}|\d\d-\d\d-\d{4}')
GROUP BY outlet, written[3]
