-- Every product file with its encoding and its text.
WITH bytes AS (
    SELECT
        *,
        hex(file_bytes) AS digits,
        try(decode(file_bytes)) AS as_utf_8,
        CASE left(digits, 4)
            WHEN 'FEFF' THEN substr(digits, 5)
            WHEN 'FFFE' THEN regexp_replace(substr(digits, 5), '(..)(..)', '\2\1', 'g')
        END AS units
    FROM product_files
),
detected AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(units, '(D[89AB]..D[C-F]..|[^D]...|D[0-7]..)*')
                THEN if(left(digits, 4) = 'FEFF', 'UTF-16BE', 'UTF-16LE')
            WHEN as_utf_8 IS NOT NULL THEN 'UTF-8'
            ELSE 'ISO-8859-1'
        END AS encoding
    FROM bytes
)
SELECT
    file_id,
    sender_id,
    received_at,
    file_bytes,
    encoding,
    encoding LIKE 'UTF-16%' OR (encoding = 'UTF-8' AND left(digits, 6) = 'EFBBBF') AS used_bom,
    coalesce(CASE encoding
        WHEN 'UTF-8' THEN if(left(digits, 6) = 'EFBBBF', substr(as_utf_8, 2), as_utf_8)
        WHEN 'ISO-8859-1' THEN array_to_string(
            [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(digits, '..')], '')
        ELSE array_to_string(
            [
                chr(if(
                    length(unit) = 4,
                    ('0x' || left(unit, 4))::INT,
                    65536 + (('0x' || left(unit, 4))::INT % 1024) * 1024
                        + ('0x' || right(unit, 4))::INT % 1024))
                FOR unit IN regexp_extract_all(units, 'D[89AB]......|....')
            ], '')
    END, '') AS text
FROM detected
