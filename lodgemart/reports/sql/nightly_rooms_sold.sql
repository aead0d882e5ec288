SELECT hotel_name, night::DATE AS night, count(*) AS rooms_sold, sum(share) AS room_revenue, avg(share) AS average_rate
FROM (
    SELECT
        hotel_name,
        unnest(range(check_in_date, check_out_date, INTERVAL 1 DAY)) AS night,
        ifnull(net_revenue_idr, 0) / (check_out_date - check_in_date) AS share
    FROM room_stays
)
GROUP BY ALL
