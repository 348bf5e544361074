SELECT customernumber, count(*) AS login_rows
FROM stage_logins
WHERE customernumber IS NOT NULL
GROUP BY customernumber
HAVING count(*) * 1000 >= (SELECT count(customernumber) FROM stage_logins)
