SELECT model, column_name, test, sum(failures)::BIGINT AS failures, sum(failures) = 0 AS passed
FROM tested_values
GROUP BY ALL
