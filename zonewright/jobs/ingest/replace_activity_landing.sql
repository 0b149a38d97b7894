SELECT * FROM activity_landing WHERE coalesce(length(is_active), 0) <= 1
