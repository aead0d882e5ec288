WITH dated AS (
    SELECT delivered_on, $day(created_at) AS created
    FROM (FROM raw_bookings UNION ALL BY NAME FROM booking_changes)
), marks AS (
    SELECT
        delivered_on,
        (SELECT max(created) FROM dated WHERE dated.delivered_on IS NULL OR dated.delivered_on < d.delivered_on)
            AS mark_before
    FROM (SELECT DISTINCT delivered_on FROM booking_changes) AS d
), tallies AS (
    SELECT
        delivered_on,
        mark_before,
        count(created) FILTER (mark_before IS NULL OR created > mark_before) AS appended_rows,
        count(*) FILTER (created <= mark_before) AS stale_rows,
        count(*) - count(created) AS undated_rows
    FROM dated JOIN marks USING (delivered_on)
    GROUP BY ALL
)
SELECT
    *,
    (SELECT count(*) FROM raw_bookings) + (sum(appended_rows) OVER (ORDER BY delivered_on))::BIGINT AS target_rows
FROM tallies
