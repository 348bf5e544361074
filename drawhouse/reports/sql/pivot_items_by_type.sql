SELECT
    month,
    count(*) FILTER (type = 'instant_game') AS instant_games,
    count(*) FILTER (type = 'lottery_game') AS lottery_games
FROM dated_bookings
GROUP BY month
