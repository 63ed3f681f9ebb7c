"""DuckDB SQL equivalents of the queries in `reports`."""

from papertrends.queries.shared_sql import (
    GRAMS,
    MONTHLY_LEADERS,
    PAPERS,
    colour_buckets_sql,
)
from papertrends.schemas import STORE_TO_INPUT_TABLE

_LATEST_WEEK = "(SELECT max(week_start_date) FROM stored_keywords)"
_LAST_MONTH = f"(date_trunc('month', {_LATEST_WEEK}) - INTERVAL 1 MONTH)::DATE"

_RANKED_WORDS = f"""
    by_week AS (
        SELECT *, row_number() OVER (
            PARTITION BY week_start_date, n ORDER BY count DESC, word)::INT AS rank
        FROM stored_keywords WHERE n IN (1, 2, 3)
    ),
    latest AS (SELECT * FROM by_week WHERE week_start_date = {_LATEST_WEEK}),
    all_time AS (
        SELECT *, row_number() OVER (PARTITION BY n ORDER BY total_count DESC, word)::INT AS rank
        FROM (SELECT n, word, sum(count)::BIGINT AS total_count
              FROM stored_keywords WHERE n IN (1, 2, 3) GROUP BY ALL)
    )"""


def _share_history_sql(ranked_relation: str) -> str:
    return f"""SELECT chosen.n, rank, word, k.week_start_date, k.week_percentage
        FROM {ranked_relation} chosen JOIN stored_keywords k USING (word) WHERE rank <= 10"""


def _leaderboard_sql(kind: str, label: str, month_expr: str) -> str:
    return f"""WITH {MONTHLY_LEADERS}
        SELECT month_start, rank, {label}, count, {colour_buckets_sql("count", "month_start")}
        FROM leaders WHERE kind = '{kind}' AND month_start = {month_expr}"""


TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in STORE_TO_INPUT_TABLE.values()
)

STATIC_REPORT = f"""
WITH {_RANKED_WORDS}, {MONTHLY_LEADERS}
SELECT 'row_counts' AS section, NULL::INT AS n, table_name AS label, NULL::VARCHAR AS issn,
       NULL::DATE AS week_start_date, row_count::DOUBLE AS value
FROM ({TABLE_ROW_COUNTS})
UNION ALL SELECT 'week_top', n, word, NULL, NULL, count FROM latest WHERE rank <= 30
UNION ALL SELECT 'word_cloud', n, word, NULL, NULL, count FROM latest WHERE rank <= 30 AND n = 2
UNION ALL SELECT 'all_time_top', n, word, NULL, NULL, total_count FROM all_time WHERE rank <= 30
UNION ALL SELECT 'week_trend', n, word, NULL, week_start_date, week_percentage
          FROM ({_share_history_sql("latest")})
UNION ALL SELECT 'all_time_trend', n, word, NULL, week_start_date, week_percentage
          FROM ({_share_history_sql("all_time")})
UNION ALL SELECT 'top_' || kind || 's', NULL, name, issn, NULL, count
          FROM leaders WHERE month_start = {_LAST_MONTH}
"""

TOP_WORDS_LATEST_WEEK = f"""
WITH {_RANKED_WORDS}
SELECT week_start_date, n, rank, word, count, {colour_buckets_sql("count", "n")}
FROM latest WHERE rank <= 30
"""

TOP_WORDS_OF_WEEK = f"""
WITH {_RANKED_WORDS}
SELECT week_start_date, n, rank, word, count, {colour_buckets_sql("count", "n")}
FROM by_week WHERE week_start_date = DATE '2024-12-09' AND n = 2 AND rank <= 20
"""

TOP_WORDS_EVERY_WEEK = f"""
WITH {_RANKED_WORDS} SELECT week_start_date, n, rank, word, count FROM by_week WHERE rank <= 20
"""

WORD_FREQUENCY_MAP = f"""
WITH {_RANKED_WORDS}
SELECT week_start_date, n,
       to_json(map(list(word ORDER BY rank), list(count ORDER BY rank)))::VARCHAR AS frequencies
FROM by_week WHERE rank <= 30 GROUP BY ALL
"""

ALL_TIME_WORD_TOTALS = """
SELECT n, word, sum(count)::BIGINT AS total_count FROM stored_keywords GROUP BY ALL
"""

TOP_WORDS_ALL_TIME = f"""
WITH {_RANKED_WORDS}
SELECT n, rank, word, total_count, {colour_buckets_sql("total_count", "n")} FROM all_time WHERE rank <= 30
"""

TREND_OF_WEEK_TOP = f"WITH {_RANKED_WORDS} {_share_history_sql('latest')}"

TREND_OF_ALL_TIME_TOP = f"WITH {_RANKED_WORDS} {_share_history_sql('all_time')}"

TREND_OF_EVERY_WEEK_TOP = f"""
WITH {_RANKED_WORDS}
SELECT chosen.week_start_date AS selected_week, chosen.n, rank, word, k.week_start_date,
       k.week_percentage
FROM by_week chosen JOIN stored_keywords k USING (word) WHERE rank <= 20
"""

RISING_KEYWORDS = """
SELECT week_start_date, n,
       row_number() OVER (PARTITION BY week_start_date, n ORDER BY gain DESC, word)::INT AS rank,
       word, week_percentage, previous_percentage, gain
FROM (
    SELECT now.*, earlier.week_percentage AS previous_percentage,
           round(now.week_percentage - earlier.week_percentage, 5) AS gain
    FROM stored_keywords now JOIN stored_keywords earlier
      ON earlier.word = now.word AND earlier.week_start_date = now.week_start_date - 7
    WHERE isfinite(now.week_percentage) AND isfinite(earlier.week_percentage)
)
WHERE gain > 0
QUALIFY rank <= 10
"""

KEYWORD_STREAKS = f"""
SELECT n, word, min(week_start_date) AS first_week, max(week_start_date) AS last_week,
       count(*) AS weeks, sum(count)::BIGINT AS total_count,
       first(week_start_date ORDER BY count DESC, week_start_date) AS peak_week,
       max(week_start_date) = {_LATEST_WEEK} AS is_current
FROM (
    SELECT *, count(*) FILTER (gap IS DISTINCT FROM 7)
              OVER (PARTITION BY n, word ORDER BY week_start_date) AS streak
    FROM (SELECT *, week_start_date - lag(week_start_date)
                    OVER (PARTITION BY n, word ORDER BY week_start_date) AS gap
          FROM stored_keywords)
)
GROUP BY n, word, streak
"""

TOP_JOURNALS_LAST_MONTH = _leaderboard_sql("journal", "name, issn", _LAST_MONTH)

TOP_AUTHORS_LAST_MONTH = _leaderboard_sql("author", "name", _LAST_MONTH)

TOP_JOURNALS = _leaderboard_sql("journal", "name, issn", "DATE '2024-11-01'")

TOP_AUTHORS = _leaderboard_sql("author", "name", "DATE '2024-11-01'")

TOP_JOURNALS_BY_MONTH = f"""
WITH {MONTHLY_LEADERS}
SELECT year(month_start)::INT AS year, month(month_start)::INT AS month, rank, name, issn, count
FROM leaders WHERE kind = 'journal'
"""

TOP_AUTHORS_BY_MONTH = f"""
WITH {MONTHLY_LEADERS}
SELECT year(month_start)::INT AS year, month(month_start)::INT AS month, rank, name, count
FROM leaders WHERE kind = 'author'
"""

JOURNAL_COUNTS = """
SELECT date_trunc('month', published_date)::DATE AS month_start, name, issn, count(*) AS count
FROM stored_journals JOIN stored_papers USING (api_name, api_id)
WHERE name <> 'NaN' AND published_date IS NOT NULL GROUP BY ALL
"""

AUTHOR_COUNTS = """
SELECT date_trunc('month', published_date)::DATE AS month_start, name, count(*) AS count
FROM stored_authors JOIN stored_papers USING (api_name, api_id)
WHERE name <> 'NaN' AND published_date IS NOT NULL GROUP BY ALL
"""

JOURNAL_KEYWORDS = f"""
WITH {GRAMS},
listed AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS journal_papers
    FROM (SELECT DISTINCT name, api_name, api_id FROM stored_journals WHERE name <> 'NaN')
    SEMI JOIN stored_papers USING (api_name, api_id)
)
SELECT name, row_number() OVER (PARTITION BY name ORDER BY papers DESC, word)::INT AS rank, word,
       papers, journal_papers
FROM (SELECT name, word, journal_papers, count(DISTINCT (api_name, api_id)) AS papers
      FROM listed JOIN grams USING (api_name, api_id) WHERE n = 2 GROUP BY ALL)
QUALIFY rank <= 5
"""

KEYWORD_TOP_AUTHORS = f"""
WITH {GRAMS}, {_RANKED_WORDS}
SELECT n, word, row_number() OVER (PARTITION BY word ORDER BY papers DESC, name)::INT AS rank, name,
       papers
FROM (
    SELECT latest.n, word, name, count(DISTINCT (api_name, api_id)) AS papers
    FROM latest JOIN runs USING (word) JOIN stored_authors USING (api_name, api_id)
    WHERE latest.rank <= 10 AND name <> 'NaN' GROUP BY ALL
)
QUALIFY rank <= 10
"""

PUBLISHER_OUTPUT_ROLLUP = f"""
WITH {PAPERS},
dated AS (
    SELECT api_name, api_id, month_start, doi NOT IN ('', 'NaN') AS has_doi,
           CASE WHEN publisher NOT IN ('', 'NaN') THEN publisher ELSE '(unknown)' END AS publisher,
           EXISTS (FROM stored_journals j
                   WHERE j.api_name = p.api_name AND j.api_id = p.api_id AND name <> 'NaN') listed
    FROM papers p WHERE published_date IS NOT NULL
)
SELECT ['publisher_month', 'publisher', 'month', 'all'][grouping(publisher, month_start) + 1]
           AS level,
       publisher, month_start, count(DISTINCT (api_name, api_id)) AS papers,
       count(DISTINCT (api_name, api_id)) FILTER (has_doi) AS with_doi,
       count(DISTINCT (api_name, api_id)) FILTER (listed) AS with_journal,
       count(name) AS author_rows, count(DISTINCT name) AS distinct_authors
FROM dated LEFT JOIN (FROM stored_authors WHERE name <> 'NaN') USING (api_name, api_id)
GROUP BY CUBE (publisher, month_start)
"""

REPORT_PERIODS = """
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY period_start DESC)::INT AS rank,
       period_start, period_end, count(*) AS row_count
FROM (
    SELECT 'week' AS kind, week_start_date AS period_start, week_start_date + 6 AS period_end
    FROM stored_keywords
    UNION ALL
    SELECT 'year', make_date(year(published_date), 1, 1), make_date(year(published_date), 12, 31)
    FROM stored_papers WHERE published_date IS NOT NULL
)
GROUP BY kind, period_start, period_end
"""
