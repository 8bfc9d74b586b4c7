-- jobs.group_near_copies, from the exact overlap of every two texts. For small tables only.
WITH RECURSIVE worded AS (
    SELECT doc_id, [
        coalesce(nullif(trim(word, '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~¡¿«»‘’‚“”„…–—'), ''), word)
        FOR word IN regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+')
    ] AS words
    FROM documents
), shingles AS (
    SELECT doc_id, greatest(len(words) - 4, 1) AS size,
           unnest([words[i:i + 4] FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), bags AS (
    SELECT doc_id, size, shingle, count(*) AS weight FROM shingles GROUP BY ALL
), links AS (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM bags x JOIN bags y ON x.shingle = y.shingle AND x.doc_id != y.doc_id
    GROUP BY x.doc_id, y.doc_id, x.size, y.size
    HAVING 9 * sum(least(x.weight, y.weight)) >= 4 * (x.size + y.size)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, class_id, count(*) OVER (PARTITION BY class_id) AS class_size, doc_id = class_id AS kept
FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id)
