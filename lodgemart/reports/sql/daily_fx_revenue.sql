SELECT
    booking_id,
    b.currency,
    booking_created_at,
    quote.rate_date,
    ifnull(quote.idr_rate, fixed_rate) AS fx_rate,
    rate_per_night::DOUBLE * nights * fx_rate AS converted_idr,
    ifnull(stated_amount::DOUBLE, converted_idr) AS gross_revenue_idr
FROM cleaned_bookings AS b
LEFT JOIN LATERAL (
    FROM fx_rates AS q
    WHERE q.currency = b.currency AND q.currency <> 'IDR' AND q.rate_date <= b.booking_created_at
        AND isfinite(idr_rate) AND idr_rate > 0
    ORDER BY rate_date DESC, published_at DESC, idr_rate DESC
    LIMIT 1
) AS quote ON true
WHERE change_id IS NULL
