SELECT * FROM stage_logins
