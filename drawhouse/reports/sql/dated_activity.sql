SELECT 'registration' AS fact, * FROM dated_registrations
UNION ALL BY NAME SELECT 'login' AS fact, * FROM dated_logins
UNION ALL BY NAME SELECT 'booking' AS fact, * FROM dated_bookings
