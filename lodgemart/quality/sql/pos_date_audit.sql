SELECT raw_value, date_form, if(year(parsed) > 0, parsed::DATE, NULL) AS parsed_date, row_count
FROM (
    SELECT
        transaction_date AS raw_value,
        count(*) AS row_count,
        $strip(transaction_date) AS trimmed,
        CASE trimmed.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Za-z]', 'a', 'g')
            WHEN '9999-99-99' THEN 'YYYY-MM-DD'
            WHEN '99999999' THEN 'YYYYMMDD'
            WHEN '99 aaa 9999' THEN 'DD Mon YYYY'
            WHEN '99/99/9999' THEN 'DD/MM/YYYY'
            WHEN '99-99-9999' THEN 'MM-DD-YYYY'
        END AS date_form,
        CASE date_form
            WHEN 'YYYY-MM-DD' THEN try_strptime(trimmed, '%Y-%m-%d')
            WHEN 'YYYYMMDD' THEN try_strptime(trimmed, '%Y%m%d')
            WHEN 'DD Mon YYYY' THEN try_strptime(trimmed, '%d %b %Y')
            WHEN 'DD/MM/YYYY' THEN try_strptime(trimmed, '%d/%m/%Y')
            WHEN 'MM-DD-YYYY' THEN try_strptime(trimmed, '%m-%d-%Y')
        END AS parsed
    FROM raw_pos_transactions
    GROUP BY transaction_date
)
