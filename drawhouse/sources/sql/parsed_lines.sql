-- The archived lines with their fields and their file's header, as named relations.
split_lines AS (
    SELECT
        file_path,
        line_no,
        CASE
            WHEN file_name = 'customerlogins.csv' THEN 'logins'
            WHEN file_name GLOB 'customerregistration_*.csv' THEN 'registrations'
            WHEN file_name = 'lotterygamespurchases.csv' THEN 'lottery'
            WHEN file_name = 'instantgamespurchases.csv' THEN 'instant'
        END AS feed,
        line SIMILAR TO ' *' AS is_blank,
        [
            nullif(if(field SIMILAR TO '"[^"]*"', field[2:-2], field), '')
            FOR field IN regexp_extract_all(line || ';', '("[^"]*"|[^;]*);', 1)
        ] AS fields
    FROM (
        SELECT
            *,
            string_split(file_path, '/')[-1] AS file_name,
            regexp_replace(line_text, '\r$', '') AS line
        FROM feed_lines
    )
),
header_lines AS (
    SELECT file_path, line_no AS header_no, fields AS header FROM split_lines WHERE NOT is_blank
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1
),
data_lines AS (
    SELECT * FROM split_lines JOIN header_lines USING (file_path)
    WHERE NOT is_blank AND line_no > header_no
)
