FROM pairs WHERE reported_at BETWEEN announced_at AND announced_at + INTERVAL 24 HOURS
