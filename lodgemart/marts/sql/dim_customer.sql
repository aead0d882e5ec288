SELECT * EXCLUDE (profiles) FROM stream_best_profile
UNION ALL
VALUES (md5('GUEST'), 'GUEST', 'Guest', NULL, NULL, NULL, NULL, 'Bronze', DATE '2024-01-01')
