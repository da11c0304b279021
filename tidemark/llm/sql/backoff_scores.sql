-- Each document's stupid-backoff score under the trigram counts of all other documents.
WITH worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), ngrams AS (
    SELECT doc_id, place, unnest([0, 1, 2, 3]) AS n, unnest(endings) AS ngram
    FROM (
        SELECT
            *,
            ['', word, lag(word) OVER w || ' ' || word, lag(word, 2) OVER w || ' ' || lag(word) OVER w || ' ' || word]
                AS endings
        FROM placed
        WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    )
), corpus_counts AS (
    SELECT ngram, count(*) AS anywhere FROM ngrams GROUP BY ALL
), own_counts AS (
    SELECT doc_id, ngram, count(*) AS own FROM ngrams GROUP BY ALL
), counted AS (
    SELECT
        doc_id,
        place,
        max(anywhere - own) FILTER (n = 0) AS c0,
        max(anywhere - own) FILTER (n = 1) AS c1,
        max(anywhere - own) FILTER (n = 2) AS c2,
        max(anywhere - own) FILTER (n = 3) AS c3
    FROM ngrams JOIN corpus_counts USING (ngram) JOIN own_counts USING (doc_id, ngram)
    GROUP BY ALL
), scored AS (
    SELECT
        doc_id,
        c1 = 0 AS is_unseen,
        least(place, 3) - CASE WHEN c3 > 0 THEN 3 WHEN c2 > 0 THEN 2 ELSE 1 END AS backoffs,
        CASE
            WHEN c3 > 0 THEN c3 / lag(c2) OVER w
            WHEN c2 > 0 THEN c2 / lag(c1) OVER w
            ELSE greatest(c1, 1) / greatest(c0, 1)
        END AS ratio
    FROM counted
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id,
    count(ratio) AS n_words,
    count(*) FILTER (is_unseen) AS n_unseen,
    coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    coalesce(sum(log10(ratio) + backoffs * log10(0.4)), 0) AS log10_score,
    pow(10, -avg(log10(ratio) + backoffs * log10(0.4))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
