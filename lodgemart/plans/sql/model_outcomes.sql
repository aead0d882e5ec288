SELECT
    model,
    max(tested)::BIGINT AS row_count,
    count(*) AS tests_run,
    count(*) FILTER (failed) AS tests_failed
FROM (
    SELECT model, column_name, test, sum(row_count) AS tested, sum(failures) > 0 AS failed
    FROM tested_values
    GROUP BY ALL
)
GROUP BY model
