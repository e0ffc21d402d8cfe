-- Every line of every upload, split into its values; `cells` is null for a skipped line.
WITH split AS (
    SELECT file_id, string_split_regex(regexp_replace(regexp_replace(
        content, '^\x{FEFF}', ''), '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
    FROM raw_files
), numbered AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM split
)
SELECT file_id, line_no,
    CASE WHEN trim(line, ' ') <> '' THEN [
        nullif(CASE WHEN starts_with(cell, '"')
            THEN replace(regexp_replace(cell, '^"((?:\\"|[^"])*)"?', '\1'), '\"', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(',' || line, ',("(?:\\"|[^"])*[^,]*|[^,]*)', 1)
    ] END AS cells
FROM numbered
