-- jobs.deduplicate_lines, by counting the shared words of every two lines. For small tables only.
WITH lines AS (
    SELECT doc_id, unnest(range(len(parts))) AS line, unnest(parts) AS content
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line) AS place,
           list_distinct(regexp_extract_all(lower(content), '[^\x20\x09-\x0D]+')) AS words
    FROM lines
), tokens AS (
    SELECT place, len(words) AS size, unnest(words) AS word FROM numbered
), matched AS (
    SELECT x.place
    FROM tokens x JOIN tokens y ON x.word = y.word AND y.place < x.place
    WHERE 5 * least(x.size, y.size) >= 4 * greatest(x.size, y.size)
    GROUP BY x.place, y.place, x.size, y.size
    HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))
), decided AS (
    SELECT doc_id, line, content, place IN (SELECT place FROM matched) AS removed FROM numbered
)
SELECT doc_id,
       if(count(line) > 0, coalesce(string_agg(content, chr(10) ORDER BY line) FILTER (NOT removed), ''), NULL) AS text,
       count(line) AS n_lines,
       count(line) FILTER (removed) AS n_removed,
       coalesce(list(line ORDER BY line) FILTER (removed), []) AS removed_lines
FROM documents LEFT JOIN decided USING (doc_id)
GROUP BY doc_id
