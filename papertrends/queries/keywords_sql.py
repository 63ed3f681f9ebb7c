"""DuckDB SQL equivalents of the queries in `keywords`."""

from papertrends.queries.shared_sql import GRAMS, PAPERS, PERCENTAGE, WEEKLY_COUNTS

WEEKLY_KEYWORDS = f"WITH {WEEKLY_COUNTS} SELECT * FROM fresh"

NGRAM_COUNTS = (
    f"WITH {WEEKLY_COUNTS} SELECT week_start_date, n, word, count FROM weekly"
)

TITLE_TOKENS = f"""
WITH {PAPERS},
stops AS (
    SELECT api_name, api_id, count(*) AS found
    FROM (SELECT api_name, api_id, unnest(tokens) AS word FROM papers)
    SEMI JOIN stop_words USING (word)
    GROUP BY ALL
)
SELECT api_name, api_id,
       if(title IS NULL, NULL, coalesce(array_to_string(tokens, ' '), '')) AS normalized,
       coalesce(len(tokens), 0)::INT AS n_tokens, coalesce(found, 0)::INT AS n_stop_tokens
FROM papers LEFT JOIN stops USING (api_name, api_id)
"""

TITLES_IN_RANGE = """
SELECT api_name, api_id, published_date, title FROM stored_papers
WHERE published_date BETWEEN DATE '2024-02-14' AND DATE '2024-11-05'
"""

KEYWORD_PAPER_INDEX = f"""
WITH {GRAMS}
SELECT api_name, api_id, word, n, count(*) AS occurrences, week_start_date FROM grams GROUP BY ALL
"""

WEEKLY_NGRAM_TOTALS = f"""
WITH {WEEKLY_COUNTS},
weeks AS (
    SELECT week_start_date, count(*) AS papers FROM papers
    WHERE title IS NOT NULL AND published_date IS NOT NULL GROUP BY ALL
)
SELECT week_start_date, n, papers, coalesce(sum(count), 0)::BIGINT AS total_week_count,
       count(word) AS distinct_grams,
       coalesce(sum(count) FILTER (rank <= 200), 0)::BIGINT AS top_count,
       top_count / nullif(total_week_count, 0) AS coverage
FROM (SELECT *, unnest([1, 2, 3]) AS n FROM weeks) LEFT JOIN weekly USING (week_start_date, n)
GROUP BY week_start_date, n, papers
"""

INTERVAL_KEYWORDS = f"""
WITH {GRAMS},
counts AS (
    SELECT n, word, count(*) AS count FROM grams
    WHERE published_date BETWEEN DATE '2024-02-14' AND DATE '2024-11-05' GROUP BY ALL
)
SELECT n, row_number() OVER (PARTITION BY n ORDER BY count DESC, word)::INT AS rank, word, count,
       {PERCENTAGE} AS percentage
FROM (SELECT *, sum(count) OVER (PARTITION BY n) AS total FROM counts)
QUALIFY rank <= 100
"""

MONTHLY_KEYWORDS_BY_SOURCE = f"""
WITH {GRAMS}
SELECT api_name, month_start, n,
       row_number() OVER (PARTITION BY api_name, month_start, n ORDER BY count DESC, word)::INT
           AS rank,
       word, count,
       100 * count / sum(count) OVER (PARTITION BY api_name, month_start, n) AS percentage,
       (sum(count) OVER (PARTITION BY month_start, word) - count)::BIGINT AS other_count
FROM (SELECT api_name, month_start, n, word, count(*) AS count
      FROM grams WHERE month_start IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 30
"""

ALL_TIME_KEYWORDS_UNCUT = f"""
WITH {WEEKLY_COUNTS}
SELECT n, row_number() OVER (PARTITION BY n ORDER BY total_count DESC, word)::INT AS rank, word,
       total_count, weeks_seen, weeks_in_cut, cut_count
FROM (
    SELECT n, word, sum(count)::BIGINT AS total_count, count(*) AS weeks_seen,
           count(*) FILTER (rank <= 200) AS weeks_in_cut,
           coalesce(sum(count) FILTER (rank <= 200), 0)::BIGINT AS cut_count
    FROM weekly GROUP BY ALL
)
QUALIFY rank <= 30
"""

KEYWORD_SUMMARY_FILES = f"""
WITH {WEEKLY_COUNTS}
SELECT week_start_date, n, word, count, total AS total_week_count FROM weekly WHERE rank <= 100
"""

STOPWORD_IMPACT = f"""
WITH {PAPERS},
usage AS (
    SELECT word, count(*) AS occurrences, count(DISTINCT (api_name, api_id)) AS papers
    FROM (SELECT api_name, api_id, unnest(tokens) AS word FROM papers) GROUP BY ALL
)
SELECT word, languages, coalesce(occurrences, 0) AS occurrences, coalesce(papers, 0) AS papers
FROM (SELECT word, string_agg(DISTINCT lang, ',' ORDER BY lang) AS languages
      FROM stop_words GROUP BY ALL)
LEFT JOIN usage USING (word)
"""

KEYWORDS_LOST_TO_FOREIGN_LISTS = f"""
WITH {GRAMS},
lost AS (
    SELECT n, runs.word, arg_min(part, place) AS blocked_by
    FROM (SELECT *, unnest(parts) AS part, generate_subscripts(parts, 1) AS place FROM runs) runs
    JOIN stop_words ON stop_words.word = part
    GROUP BY api_name, api_id, pos, n, runs.word
    HAVING NOT bool_or(lang = 'en')
)
SELECT n, row_number() OVER (PARTITION BY n ORDER BY count DESC, word)::INT AS rank, word, count,
       blocked_by
FROM (SELECT *, count(*) AS count FROM lost GROUP BY ALL)
QUALIFY rank <= 30
"""

KEYWORD_BURSTS = f"""
WITH {WEEKLY_COUNTS},
bigrams AS (SELECT * FROM weekly WHERE n = 2),
totals AS (SELECT DISTINCT week_start_date, total FROM bigrams),
compared AS (
    SELECT *,
           (SELECT coalesce(sum(count), 0) FROM bigrams earlier
            WHERE earlier.word = now.word
              AND now.week_start_date - earlier.week_start_date BETWEEN 1 AND 56) AS prior_count,
           (SELECT sum(total) FROM totals earlier
            WHERE now.week_start_date - earlier.week_start_date BETWEEN 1 AND 56) AS prior_total
    FROM bigrams now WHERE count >= 3
)
SELECT week_start_date, word, count, prior_count::BIGINT AS prior_count,
       total * (prior_count + 1) / (prior_total + 1) AS expected, count / expected AS lift
FROM compared
WHERE prior_total > 0 AND count * (prior_total + 1) >= 3 * total * (prior_count + 1)
"""

KEYWORD_COOCCURRENCE = f"""
WITH {PAPERS},
used AS (SELECT * FROM papers WHERE title IS NOT NULL AND published_date IS NOT NULL),
mentions AS (
    SELECT *, count(*) OVER (PARTITION BY month_start, word) AS alone
    FROM (SELECT DISTINCT api_name, api_id, month_start, unnest(tokens) AS word FROM used)
    ANTI JOIN stop_words USING (word)
),
pairs AS (
    SELECT month_start, a.word AS word_a, b.word AS word_b, a.alone * b.alone AS chance,
           count(*) AS papers
    FROM mentions a JOIN mentions b USING (api_name, api_id, month_start)
    WHERE a.word < b.word GROUP BY ALL
)
SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY papers DESC, word_a, word_b)::INT
           AS rank,
       word_a, word_b, papers, papers * in_month / chance AS lift
FROM pairs
JOIN (SELECT month_start, count(*) AS in_month FROM used GROUP BY ALL) USING (month_start)
QUALIFY rank <= 100
"""

KEY_PHRASES = f"""
WITH RECURSIVE {PAPERS},
words AS (
    SELECT * FROM (
        SELECT [api_name, api_id] AS paper, week_start_date AS week, unnest(tokens) AS word,
               generate_subscripts(tokens, 1) AS pos
        FROM papers WHERE week_start_date IS NOT NULL
    ) ANTI JOIN stop_words USING (word)
),
uses AS (
    SELECT paper, week, pos, word AS phrase, 1 AS n FROM words
    UNION ALL
    SELECT u.paper, u.week, w.pos, u.phrase || ' ' || w.word, n + 1
    FROM uses u JOIN words w ON w.paper = u.paper AND w.pos = u.pos + 1
    QUALIFY count(DISTINCT u.paper) OVER (PARTITION BY u.phrase, w.word) >= 5
),
frequent AS (
    SELECT phrase, n, sum(held)::BIGINT AS papers, min(week) AS first_week, max(week) AS last_week,
           first(week ORDER BY held DESC, week) AS peak_week, max(held) AS peak_papers
    FROM (SELECT phrase, n, week, count(DISTINCT paper) AS held FROM uses WHERE n > 1 GROUP BY ALL)
    GROUP BY ALL
)
SELECT * FROM frequent own
ANTI JOIN frequent longer
    ON longer.n > own.n AND 100 * longer.papers >= 80 * own.papers
   AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
"""
