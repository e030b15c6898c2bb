-- The normalised header names of every price file that has a header.
-- uses: price_lines
SELECT file_id, [translate(lower(trimmed(cell)), ' áéíóú', '_aeiou') FOR cell IN cells] AS header
FROM price_lines
WHERE row_no = 1
