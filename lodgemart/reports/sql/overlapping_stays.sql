SELECT s.*, count(*) AS overlap_count, count(*) FILTER (other.hotel_name = s.hotel_name) AS same_hotel_count
FROM identified_stays AS s
JOIN identified_stays AS other ON other.customer_id = s.customer_id
WHERE other <> s AND other.check_in_date < s.check_out_date AND s.check_in_date < other.check_out_date
GROUP BY ALL
