"""Reference SQL (DuckDB dialect) for the text jobs."""

TEXT_STATS_SQL = r"""
WITH d AS (SELECT doc_id, lang, coalesce(text, '') AS t,
                  list_filter(regexp_split_to_array(coalesce(text, ''), '\s+'), lambda w: w <> '') AS ws
           FROM documents)
SELECT doc_id, lang, len(ws) AS n_words,
       CAST(length(regexp_replace(t, '[^\p{L}]', '', 'g')) AS BIGINT) AS letters,
       CASE WHEN len(ws) > 0 THEN list_sum(list_transform(ws, lambda w: length(w))) / len(ws) END AS mean_word_length,
       CAST(len(regexp_extract_all(t, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS BIGINT) AS pattern_matches
FROM d
"""

WORD_FREQUENCY_SQL = r"""
WITH w AS (SELECT doc_id, lower(unnest(list_filter(regexp_split_to_array(coalesce(text, ''), '\s+'),
                                                   lambda x: x <> ''))) AS word FROM documents)
SELECT word, count(*) AS n, count(DISTINCT doc_id) AS docs, count(*) = 1 AS seen_once FROM w GROUP BY word
"""
