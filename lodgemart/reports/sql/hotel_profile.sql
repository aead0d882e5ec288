SELECT
    h.hotel_name,
    h.hotel_key,
    min(n.night) AS first_night,
    max(n.night) AS last_night,
    ifnull(max(n.rooms_sold), 0) AS peak_rooms,
    sum(n.room_revenue) / sum(n.rooms_sold) AS average_rate,
    (SELECT count(DISTINCT room_type) FROM stg_bookings WHERE hotel_name = h.hotel_name) AS room_types,
    (
        SELECT count(DISTINCT outlet_name)
        FROM stg_pos_transactions
        WHERE hotel_name = h.hotel_name AND hotel_name <> 'Unknown' AND outlet_name <> ''
    ) AS outlets,
    (
        SELECT count(DISTINCT campaign_name)
        FROM stg_marketing_performance
        WHERE hotel_name = h.hotel_name AND campaign_name <> ''
    ) AS campaigns
FROM dim_hotel AS h
LEFT JOIN nightly_rooms_sold AS n ON n.hotel_name = h.hotel_name
GROUP BY h.hotel_name, h.hotel_key
