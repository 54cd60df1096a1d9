"""DuckDB reference implementations of the corpus queries, to the extent they can be expressed in SQL."""

# Base quality signals and boilerplate detection, using the default rules and treating each source as a host.
QUALITY_VERDICTS = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, start, word || ' ' || lead(word, 1) OVER reading || ' ' || lead(word, 2) OVER reading || ' '
           || lead(word, 3) OVER reading || ' ' || lead(word, 4) OVER reading AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY start)
    QUALIFY run IS NOT NULL
), repeats AS (
    SELECT doc_id, count(DISTINCT start + shift) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(5) AS shifts(shift)
    GROUP BY doc_id
), lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
           regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normal
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE len(words) > 0
), judged_lines AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal) AS holders,
           holders > 50 OR holders >= 5 AND holders > 0.1 * count(DISTINCT doc_id) OVER (PARTITION BY source) AS removed
    FROM lines
), by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS copies, count(*) FILTER (removed) AS removed_lines,
           sum(len(words)) FILTER (removed) AS removed_words
    FROM judged_lines GROUP BY doc_id
), signals AS (
    SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(copies, 0) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           coalesce(removed_lines, 0) AS n_removed_lines, coalesce(removed_words, 0)::BIGINT AS n_removed_words,
           n_removed_words > 0 AND n_words - n_removed_words < greatest(10, 0.3 * n_words) AS depleted
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN by_lines USING (doc_id)
)
SELECT * EXCLUDE (n_removed_lines, n_removed_words, depleted), NOT base_failed AND NOT depleted AS kept,
       n_removed_lines, n_removed_words, depleted
FROM signals
"""

_LOWERED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SOURCE_DIVERGENCE = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
occurrences AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS lang_n FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL),
cells AS (
    SELECT lang, source, term, lang_n, coalesce(n, 0) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)),
shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER own AS p,
           1 + 1000000000::HUGEINT * (lang_n + 5) // sum(lang_n + 5) OVER own AS q
    FROM cells WINDOW own AS (PARTITION BY lang, source)),
pairs AS (SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE a.source <> item),
distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS distance
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(distance, 0)::BIGINT AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""

_PLAIN_WORDS = (
    rf"regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_LEAKS = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width, array_to_string(words[place:place + 9], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM items WHERE len(words) > 0)),
onward AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)),
stretches AS (
    SELECT doc_id, place, width, array_to_string(words[1:width], ' ') AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM onward)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM stretches JOIN windows USING (width, phrase)),
leaks AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN leaks USING (doc_id)
"""

_NEAREST_ENTRIES = """
nearest{0} AS MATERIALIZED (
    SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
    FROM cells JOIN codebooks{0} USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1),"""
_REFINED_CODEBOOKS = """
means{0} AS (
    SELECT part, place, entry, floor(sum(x) / count(*))::HUGEINT AS mean
    FROM cells JOIN nearest{0} USING (vec_id, part) GROUP BY ALL),
codebooks{1} AS MATERIALIZED (
    SELECT part, place, entry, coalesce(mean, centre) AS centre
    FROM codebooks{0} LEFT JOIN means{0} USING (part, place, entry)),"""
_KMEANS_ROUNDS = "".join(
    (_NEAREST_ENTRIES + _REFINED_CODEBOOKS).format(i, i + 1) for i in range(6)
)

VECTOR_CODES = f"""
WITH vectors AS (SELECT * FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
cells AS MATERIALIZED (
    SELECT vec_id, place // width AS part, place, floor(4096 * component::DOUBLE)::HUGEINT AS x
    FROM (SELECT vec_id, len(embedding) // 8 AS width, unnest(embedding) AS component,
                 unnest(range(len(embedding))) AS place
          FROM vectors)),
seeds AS (SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM vectors QUALIFY entry < 16),
codebooks0 AS MATERIALIZED (SELECT part, place, entry, x AS centre FROM cells JOIN seeds USING (vec_id)),
{_KMEANS_ROUNDS}{_NEAREST_ENTRIES.format(6)}
codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM nearest6 GROUP BY vec_id)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, place)) FROM codebooks6) AS codebooks_sha256
FROM codes JOIN vectors USING (vec_id)
"""
