"""DuckDB reference SQL for the corpus queries that can be computed by brute force."""

_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _words(pattern: str) -> str:
    return f"regexp_extract_all(coalesce({_LOWERED}, ''), '{pattern}')"


_ALPHANUMERIC_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_BLANK_SEPARATED_WORDS = _words(r"[^\x20\x09-\x0D]+")

_COMPONENTS_OF_LINKS = """
reached(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
), components AS (SELECT a, min(b) AS least_id FROM reached GROUP BY a)
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item, words[first:first + 9] AS run
    FROM items, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(first)
    WHERE len(words) > 0
), runs AS (
    SELECT doc_id, unnest([(first, words[first:first + size - 1])
                           FOR first IN generate_series(1, len(words) - size + 1)]) AS found
    FROM texts, (SELECT DISTINCT len(run) AS size FROM windows)
), hit_words AS (
    SELECT doc_id, item, unnest(range(found[1], found[1] + len(run))) AS place
    FROM runs JOIN windows ON found[2] = run
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS parts FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
      AND list_bool_or([part != 0 FOR part IN embedding])
), links AS (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM usable one JOIN usable other ON len(one.parts) = len(other.parts)
    WHERE a != b AND list_cosine_similarity(one.parts, other.parts) >= 0.95
), {_COMPONENTS_OF_LINKS}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.a = vec_id) AS n_links,
       coalesce(least_id, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON a = vec_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_BLANK_SEPARATED_WORDS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[first:first + 2], ' ')
                                  FOR first IN generate_series(1, greatest(len(words) - 2, 1))
                                  IF len(words) > 0]) AS shingles
    FROM texts
), held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM held one JOIN held other USING (shingle)
    WHERE a != b
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), {_COMPONENTS_OF_LINKS}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(least_id, doc_id) AS component_id,
       doc_id = component_id AS kept
FROM sets LEFT JOIN components ON a = doc_id
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), counts AS MATERIALIZED (
    SELECT lang, run, count(*) AS count
    FROM (SELECT lang, unnest([words[first:first + size - 1]
                               FOR first IN generate_series(1, len(words) - size + 1)]) AS run
          FROM pieces, generate_series(1, 4) AS sizes(size))
    GROUP BY ALL HAVING count(*) >= 30
), cuts AS (
    SELECT c.lang, c.run, c.count AS a, lefts.count AS l, rights.count AS r,
           (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(run))) AS cut FROM counts) c
    JOIN counts lefts ON lefts.lang = c.lang AND lefts.run = c.run[:cut]
    JOIN counts rights ON rights.lang = c.lang AND rights.run = c.run[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.run ORDER BY score, cut) = 1
), inner_runs AS (
    SELECT lang, count, len(run) AS size,
           unnest([run[1:2], run[2:3], run[3:4], run[1:3], run[2:4]]) AS part
    FROM counts
), whole AS (
    SELECT cuts.*, array_to_string(run, ' ') AS phrase FROM cuts
    ANTI JOIN inner_runs i
        ON i.lang = cuts.lang AND part = run AND size > len(run) AND 100 * i.count >= 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM whole JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
