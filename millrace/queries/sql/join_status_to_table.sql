SELECT * EXCLUDE (announced_at, reported_at) FROM pairs
