-- Every lower-case spelling that has a standard label, by the raw column in which it occurs.
SELECT column_name, label, unnest(spellings) AS spelling
FROM (VALUES
    ('booking_status', 'Confirmed', ['confirmed', 'confirm']),
    ('booking_status', 'Checked In', ['checkedin', 'checked_in', 'checked in', 'checked-in']),
    ('booking_status', 'Checked Out', ['checkedout', 'checked_out', 'checked out', 'completed']),
    ('booking_status', 'Cancelled', ['canceled', 'cancelled', 'cancel', 'cnx']),
    ('booking_status', 'No Show', ['no_show', 'no show', 'noshow', 'no-show']),
    ('is_loyalty_member', 'true', ['1', 'yes', 'true']),
    ('is_loyalty_member', 'false', ['0', 'no', 'false']),
    ('item_name', 'Nasi Goreng', ['nasi goreng spesial', 'nasi_goreng', 'nasi goreng']),
    ('item_name', 'Cocktail', ['coctail', 'cocktail']),
    ('item_name', 'Coffee', ['coffee', 'coffee (hot)', 'kopi']),
    ('payment_method', 'Cash', ['cash']),
    ('payment_method', 'Credit Card', ['credit card', 'cc']),
    ('payment_method', 'Dana', ['dana']),
    ('payment_method', 'GoPay', ['gopay']),
    ('payment_method', 'OVO', ['ovo'])
) AS code_sets (column_name, label, spellings)
