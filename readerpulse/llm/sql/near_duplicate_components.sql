-- For documents with distinct ids.
WITH RECURSIVE words AS (
    SELECT doc_id, unnest(split) AS word, unnest(range(len(split))) AS place, len(split) AS count
    FROM (
        SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS split
        FROM ${lowered_documents}
    )
), members AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                     lead(word, 3) OVER text) AS shingle
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 4 <= count
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN members USING (doc_id)
    GROUP BY doc_id
), sharing AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT a.doc_id, other
    FROM sharing JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT doc_id,
       n_shingles,
       (SELECT min(other) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
