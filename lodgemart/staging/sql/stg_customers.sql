SELECT * EXCLUDE (change_id, changed_at, delivered_on) FROM cleaned_profiles WHERE change_id IS NULL
