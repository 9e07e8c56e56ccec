"""DuckDB reference queries that the tests use to validate some of the reports in :mod:`tidemark.llm.queries`."""

EXACT_COPY_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER by_preference AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER by_preference = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW by_preference AS (PARTITION BY content ORDER BY n_chars DESC, doc_id)
"""

LANGUAGE_MODEL_SCORES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), histories AS (
    SELECT *, lag(word, 1) OVER in_order AS one_before, lag(word, 2) OVER in_order AS two_before
    FROM words
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), counts_elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS all_words,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS unigrams,
        count(one_before) OVER (PARTITION BY word, one_before)
            - count(one_before) OVER (PARTITION BY word, one_before, doc_id) AS bigrams,
        count(two_before) OVER (PARTITION BY word, one_before, two_before)
            - count(two_before) OVER (PARTITION BY word, one_before, two_before, doc_id) AS trigrams
    FROM histories
), scores AS (
    SELECT doc_id, unigrams = 0 AS is_unknown,
        least(place, 3) - sign(unigrams) - sign(bigrams) - sign(trigrams) AS n_backoffs,
        pow(0.4, n_backoffs) * CASE
            WHEN trigrams > 0 THEN trigrams / lag(bigrams) OVER in_order
            WHEN bigrams > 0 THEN bigrams / lag(unigrams) OVER in_order
            WHEN unigrams > 0 THEN unigrams / all_words
            ELSE 1 / (1 + all_words)
        END AS score
    FROM counts_elsewhere
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (is_unknown) AS n_unknown,
    count(*) FILTER (n_backoffs > 0) AS n_backed_off, coalesce(sum(log10(score)), 0) AS log10_score,
    pow(10, -avg(log10(score))) AS perplexity
FROM texts LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
"""
