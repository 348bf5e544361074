-- DuckDB counts edits in bytes, so each pair is first respelled with one ASCII character per letter.
WITH people AS (
    SELECT
        id, email, postalcode, left(dateofbirth, 10) AS born,
        string_split(lower(givennames || ' ' || familyname), '') AS letters
    FROM customers
),
pairs AS (
    SELECT
        a.id AS id_a, b.id AS id_b, a.email = b.email AS same_email,
        a.letters AS letters_a, b.letters AS letters_b,
        list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM people a JOIN people b ON a.postalcode = b.postalcode AND a.born = b.born AND a.id < b.id
)
SELECT
    id_a,
    id_b,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
    )::INT AS distance,
    same_email
FROM pairs
WHERE distance <= 2
