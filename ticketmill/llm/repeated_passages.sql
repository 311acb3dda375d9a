WITH split AS (
    SELECT doc_id, regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
),
windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows
),
marked AS (
    SELECT *, bool_or(is_repeat) OVER behind AS is_removed
    FROM judged
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(ifnull(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
