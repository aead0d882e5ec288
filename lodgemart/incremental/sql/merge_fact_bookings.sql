-- A booking's snapshot rows all tie, so they stay together unless some change outranks them.
SELECT * EXCLUDE (changed_at)
FROM keyed_bookings
WHERE change_id IS NULL OR booking_id <> ''
QUALIFY rank() OVER (PARTITION BY booking_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
