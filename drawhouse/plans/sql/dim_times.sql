SELECT "timestamp", hour, day, week, month, year, weekday FROM times
