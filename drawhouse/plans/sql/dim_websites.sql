SELECT * FROM websites
