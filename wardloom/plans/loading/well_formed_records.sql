-- The well-formed delivery records, with their unquoted fields in list f.
-- A layout has a letter per field: i id, s text, b boolean, d date, t timestamp, m money.
WITH layouts (target_table, layout) AS (
    VALUES ('departments', 'issb'), ('doctors', 'isssdi'), ('patients', 'isssdss'), ('rooms', 'issm'),
           ('appointments', 'tsii'), ('admissions', 'ttsiii')
), split AS (
    SELECT line_id, load_id, target_table, layout,
           [CASE WHEN cell = 'NULL' THEN NULL
                 WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"')
                 ELSE cell END
            FOR cell IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS f
    FROM load_lines JOIN layouts USING (target_table)
    WHERE regexp_full_match(csv_line || ',', '(("([^"\r\n]|"")*"|[^,"\r\n]*),)+')
)
SELECT line_id, load_id, target_table, f
FROM split
WHERE len(f) = length(layout) AND list_bool_and(list_transform(f, lambda v, n: v IS NULL OR CASE layout[n]
    WHEN 'i' THEN regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL
    WHEN 'b' THEN v IN ('True', 'False')
    WHEN 'm' THEN regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')
    WHEN 'd' THEN regexp_full_match(v, '\d{4}-\d\d-\d\d') AND v >= '0001' AND try_cast(v AS DATE) IS NOT NULL
    WHEN 't' THEN regexp_full_match(v, '\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?') AND v >= '0001'
                  AND v[12:13] < '24' AND try_cast(v AS TIMESTAMP) IS NOT NULL
    ELSE true END))
