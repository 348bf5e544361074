SELECT website AS name, year_month, count(*) AS num_access FROM dated_logins GROUP BY ALL
