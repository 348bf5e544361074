SELECT website AS name, weekday, count(*) AS num_registrations FROM dated_registrations GROUP BY ALL
