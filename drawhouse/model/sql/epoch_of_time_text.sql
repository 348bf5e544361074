CASE
    WHEN raw."timestamp" IS NULL THEN 0
    WHEN regexp_matches(raw."timestamp", '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND NOT starts_with(raw."timestamp", '0000')
        THEN epoch(try_strptime(left(raw."timestamp", 19), '%Y-%m-%d %H:%M:%S'))::BIGINT
END
