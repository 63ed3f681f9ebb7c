"""DuckDB SQL fragments shared by the `*_sql` modules."""


def tokens(title_expr: str) -> str:
    """Build a SQL expression that splits a title into a list of lowercase tokens."""
    cleaned_expr = (
        rf"regexp_replace(replace({title_expr}, '-', ' '), '[^\p{{L}} ]', '', 'g')"
    )
    lowercase_expr = f"lower(replace({cleaned_expr}, 'İ', 'i' || chr(775)))"
    return (
        f"list_filter(string_split({lowercase_expr}, ' '), lambda token: token <> '')"
    )


def valid_date_sql(text_expr: str) -> str:
    """Build a SQL expression that parses a leading ISO date, or yields null if it is invalid."""
    return rf"""CASE WHEN {text_expr} NOT LIKE '0000%'
        THEN try_cast(regexp_extract({text_expr}, '^\d{{4}}-\d{{2}}-\d{{2}}') AS DATE) END"""


def votes(relation: str) -> str:
    """Build the `votes` CTE: stop-word language detection for each distinct title in a relation."""
    return f"""
    ballots AS (
        SELECT title, lang, count(*) AS votes
        FROM (SELECT title, unnest({tokens("title")}) AS word
              FROM (SELECT DISTINCT title FROM {relation}))
        JOIN (SELECT DISTINCT lang, word FROM stop_words) USING (word)
        GROUP BY ALL
    ),
    votes AS (
        SELECT title,
               coalesce(max(votes) FILTER (lang = 'en'), 0)::INT AS english_votes,
               coalesce(max(votes) FILTER (lang <> 'en'), 0)::INT AS other_votes,
               coalesce(regexp_matches(array_to_string({tokens("title")}, ' '), '[a-z]'), false)
                   AND english_votes >= other_votes AS is_english
        FROM (SELECT DISTINCT title FROM {relation}) LEFT JOIN ballots USING (title)
        GROUP BY title
    )"""


def first_wins_cte(relation: str) -> str:
    """Build the `accepted` CTE: first-wins deduplication by key and by title, in `seq` order.

    Must be used inside a WITH RECURSIVE clause.
    """
    return f"""
    contest AS (
        SELECT seq, api_name, api_id, title, false AS wins FROM {relation} WHERE api_id IS NOT NULL
        UNION ALL
        SELECT seq, api_name, api_id, title,
               seq = min(seq) OVER (PARTITION BY api_name, api_id)
               AND (title IS NULL OR seq = min(seq) OVER (PARTITION BY title))
        FROM (
            SELECT * FROM contest
            QUALIFY NOT bool_or(wins) OVER (PARTITION BY api_name, api_id)
                AND (title IS NULL OR NOT bool_or(wins) OVER (PARTITION BY title))
        )
    ),
    accepted AS (SELECT * FROM {relation} WHERE seq IN (SELECT seq FROM contest WHERE wins))"""


def admission_cte(relation: str) -> str:
    """Build CTEs that drop rows with an already stored key or title, then apply `first_wins_cte`."""
    return f"""
    unstored AS (
        SELECT * FROM {relation}
        ANTI JOIN stored_papers AS by_key USING (api_name, api_id)
        ANTI JOIN stored_papers AS by_title USING (title)
    ), {first_wins_cte("unstored")}"""


def colour_buckets_sql(count_col: str, partition_col: str) -> str:
    """Build the `scaled` (min-max normalised count) and `bucket` (colour index) columns."""
    min_expr, max_expr = (
        f"{agg_func}({count_col}) OVER (PARTITION BY {partition_col})"
        for agg_func in ("min", "max")
    )
    range_expr = f"nullif({max_expr} - {min_expr}, 0)"
    return f"""coalesce(({count_col} - {min_expr}) / {range_expr}, 0) AS scaled,
        coalesce(19 * ({count_col} - {min_expr}) // {range_expr}, 0)::INT AS bucket"""


def monthly_leaders_cte(table_prefix: str) -> str:
    """Build the monthly `leaders` CTE from `<table_prefix>_papers`, `_authors` and `_journals`."""
    return f"""
    leaders AS (
        SELECT *, row_number() OVER (
            PARTITION BY kind, month_start ORDER BY count DESC, name, issn NULLS FIRST)::INT AS rank
        FROM (
            SELECT kind, date_trunc('month', published_date)::DATE AS month_start, name, issn,
                   count(*) AS count
            FROM (SELECT *, 'journal' AS kind FROM {table_prefix}_journals
                  UNION ALL BY NAME SELECT *, 'author' AS kind FROM {table_prefix}_authors)
            JOIN {table_prefix}_papers USING (api_name, api_id)
            WHERE name <> 'NaN' AND published_date IS NOT NULL
            GROUP BY ALL
        )
        QUALIFY rank <= 20
    )"""


WORK_DOI = (
    "coalesce(doi, list_filter(identifiers, lambda it: it.type = 'DOI')[-1].identifier)"
)

ISSN = """string_split(
    list_filter(journal.identifiers, lambda it: contains(it, 'issn'))[-1], ':')[2]"""

OWN_CHILD_COUNTS = """coalesce(len(authors), 0) AS author_rows,
    coalesce(len(journals), 0) AS journal_rows"""

PERCENTAGE = "((20000000 * count::HUGEINT + total) // (2 * total))::DOUBLE / 100000"

WORKS = f"""
    works AS (
        SELECT * REPLACE ({WORK_DOI} AS doi), id AS api_id,
               {valid_date_sql("published")} AS published_date
        FROM staged_works
    )"""

_HIT_SCHEMA = """[{"id": "VARCHAR", "title": "VARCHAR", "doi": "VARCHAR", "publishedDate": "VARCHAR",
    "publisher": "VARCHAR", "language": {"code": "VARCHAR"}, "authors": [{"name": "VARCHAR"}],
    "identifiers": [{"identifier": "VARCHAR", "type": "VARCHAR"}],
    "journals": [{"title": "VARCHAR", "identifiers": ["VARCHAR"]}]}]"""

HITS = f"""
    hits AS (
        SELECT page_id, run_date, position, hit.*
        FROM (
            SELECT page_id, run_date, unnest(results) AS hit,
                   (generate_subscripts(results, 1) - 1)::INT AS position
            FROM (
                SELECT *, from_json(
                    json_extract(CASE WHEN json_valid(body) THEN body END, '$.results'),
                    '{_HIT_SCHEMA}') AS results
                FROM json_pages WHERE http_status = 200
            )
        )
    )"""

PAPERS = f"""
    papers AS (
        SELECT *, date_trunc('week', published_date)::DATE AS week_start_date,
               date_trunc('month', published_date)::DATE AS month_start, {tokens("title")} AS tokens
        FROM stored_papers
    )"""

# `runs` contains all n-grams of one to three tokens; `grams` excludes those with a stop word.
GRAMS = f"""{PAPERS},
    runs AS (
        SELECT * EXCLUDE (tokens, title), tokens[pos : pos + n - 1] AS parts,
               array_to_string(parts, ' ') AS word
        FROM (SELECT *, unnest([1, 2, 3]) AS n
              FROM (SELECT *, generate_subscripts(tokens, 1) AS pos FROM papers))
        WHERE pos + n - 1 <= len(tokens)
    ),
    grams AS (
        SELECT * FROM runs
        WHERE parts[1] NOT IN (SELECT word FROM stop_words)
          AND (n < 2 OR parts[2] NOT IN (SELECT word FROM stop_words))
          AND (n < 3 OR parts[3] NOT IN (SELECT word FROM stop_words))
    )"""

# `weekly` contains the weekly count of every n-gram; `fresh` is the recomputed keyword table.
WEEKLY_COUNTS = f"""{GRAMS},
    weekly AS (
        SELECT *, sum(count) OVER (PARTITION BY week_start_date, n)::BIGINT AS total,
               row_number() OVER (PARTITION BY week_start_date, n ORDER BY count DESC, word) AS rank
        FROM (SELECT week_start_date, n, word, count(*) AS count
              FROM grams WHERE week_start_date IS NOT NULL GROUP BY ALL)
    ),
    fresh AS (
        SELECT week_start_date, n, word, count, {PERCENTAGE} AS week_percentage
        FROM weekly WHERE rank <= 200
    )"""

MONTHLY_LEADERS = monthly_leaders_cte("stored")

ROWS_PER_KEY = """
    rows_per_key AS (
        SELECT api_name, api_id, count(*) FILTER (tag = 'paper') AS paper_rows,
               count(*) FILTER (tag = 'author') AS author_rows,
               count(*) FILTER (tag = 'journal') AS journal_rows
        FROM (SELECT api_name, api_id, 'paper' AS tag FROM stored_papers
              UNION ALL SELECT api_name, api_id, 'author' FROM stored_authors
              UNION ALL SELECT api_name, api_id, 'journal' FROM stored_journals)
        GROUP BY ALL
    )"""
