-- The non-blank lines of all archived files, split into cells and typed.
WITH split AS (
    SELECT file_path, line_text, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
        [
            nullif(if(cell LIKE '"%"', regexp_replace(cell[2:-2], '\\(["\\])', '\1', 'g'), cell), '')
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
        ] AS cells
    FROM export_lines
    WHERE regexp_matches(line_text, '[^\x00-\x20]')
)
SELECT *,
    if(regexp_full_match(cells[1], '[+-]?[0-9]+'), try_cast(cells[1] AS BIGINT), NULL) AS id,
    [if(regexp_full_match(cell, '[-+.0-9eE]+'), try_cast(cell AS DECIMAL(18, 2)), NULL) FOR cell IN cells] AS money,
    CASE lower(cells[12]) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag
FROM split
