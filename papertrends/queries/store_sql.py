"""DuckDB SQL equivalents of the queries in `store`."""

from papertrends.queries.networks_sql import PAPER_GROUPS
from papertrends.queries.shared_sql import (
    ROWS_PER_KEY,
    WEEKLY_COUNTS,
    WORKS,
    admission_cte,
    monthly_leaders_cte,
)
from papertrends.schemas import INPUT_TABLES, STORE_TO_INPUT_TABLE

_COLUMNS = [
    (table, input_table, *column_ddl.split())
    for table, input_table in STORE_TO_INPUT_TABLE.items()
    for column_ddl in INPUT_TABLES[input_table].split(",")
]

CREATE_STORE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
        count(*) AS row_count, count(*) - count({column}) AS null_count FROM {input_table}"""
    for table, input_table, column, data_type in _COLUMNS
)

DATABASE_REPORT_VIEWS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        CASE WHEN '{data_type}' = 'string' THEN coalesce(sum(length({column}::VARCHAR)), 0)
        END::BIGINT AS total_length FROM {input_table}"""
    for table, input_table, column, data_type in _COLUMNS
)

RESET_STORE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {drop_order} AS drop_order, count(*) AS rows_before,
        false AS exists_after_reset, 0::BIGINT AS rows_after_create FROM {STORE_TO_INPUT_TABLE[table]}"""
    for drop_order, table in enumerate(["author", "journal", "paper", "keyword"], 1)
)

APPEND_NEW_KEYWORDS = f"""
WITH {WEEKLY_COUNTS}
SELECT *, false AS is_new FROM stored_keywords
UNION ALL
SELECT *, true FROM fresh ANTI JOIN stored_keywords USING (week_start_date, word)
"""

REPLACE_WEEK_KEYWORDS = f"""
WITH {WEEKLY_COUNTS}
SELECT *, false AS is_new FROM stored_keywords WHERE year(week_start_date) <> 2024
UNION ALL
SELECT *, true FROM fresh WHERE year(week_start_date) = 2024
"""

BACKFILL_MISSING_KEYWORDS = f"""
WITH {WEEKLY_COUNTS}
SELECT * FROM fresh
ANTI JOIN stored_keywords AS filled USING (week_start_date, n)
ANTI JOIN stored_keywords AS taken USING (week_start_date, word)
"""

CASCADE_DELETE_PAPERS = f"""
WITH {ROWS_PER_KEY}
SELECT * FROM rows_per_key ANTI JOIN paper_removals USING (api_name, api_id)
"""

_UNREQUESTED = "ANTI JOIN paper_removals USING (api_name, api_id)"

RECLAIM_DELETED_ROWS = " UNION ALL ".join(
    f"""SELECT *, rows_before - rows_after AS rows_reclaimed, rows_after AS rows_on_disk
        FROM (SELECT '{table}' AS table_name, (SELECT count(*) FROM {input_table}) AS rows_before,
                     count(*) AS rows_after
              FROM {input_table} {"" if table == "keyword" else _UNREQUESTED})"""
    for table, input_table in STORE_TO_INPUT_TABLE.items()
)


def _inherited_column_sql(column: str) -> str:
    first_expr = f"first({column} ORDER BY node)"
    return f"coalesce({first_expr} FILTER ({column} NOT IN ('', 'NaN')), {first_expr}) AS {column}"


def _merged_children_cte(child_table: str, columns: str) -> str:
    return f"""
    merged_{child_table} AS (
        SELECT lead_api_name AS api_name, lead_api_id AS api_id, {columns}
        FROM stored_{child_table} JOIN members USING (api_name, api_id)
        QUALIFY node = min(node) OVER (PARTITION BY label)
    )"""


_MERGED_TABLES = f"""{PAPER_GROUPS},
    merged_papers AS (
        SELECT lead_api_name AS api_name, lead_api_id AS api_id, {_inherited_column_sql("title")},
               {_inherited_column_sql("doi")}, first(published_date ORDER BY node) AS published_date,
               {_inherited_column_sql("publisher")}, count(*) AS merged_papers
        FROM members GROUP BY lead_api_name, lead_api_id
    ), {_merged_children_cte("authors", "name")}, {_merged_children_cte("journals", "issn, name")}"""

MERGE_DUPLICATE_PAPERS = f"""
WITH RECURSIVE {_MERGED_TABLES}
SELECT p.*, coalesce(a.count, 0) AS author_rows, coalesce(j.count, 0) AS journal_rows
FROM merged_papers p
LEFT JOIN (SELECT api_name, api_id, count(*) AS count FROM merged_authors GROUP BY ALL) a
    USING (api_name, api_id)
LEFT JOIN (SELECT api_name, api_id, count(*) AS count FROM merged_journals GROUP BY ALL) j
    USING (api_name, api_id)
"""

MERGED_PAPER_KEYS = f"""
WITH RECURSIVE {PAPER_GROUPS}
SELECT api_name, api_id, lead_api_name, lead_api_id FROM members WHERE node <> label
"""

MERGED_MONTHLY_LEADERBOARDS = f"""
WITH RECURSIVE {_MERGED_TABLES}, {monthly_leaders_cte("merged")}
SELECT kind, month_start, rank, name, issn, count FROM leaders
"""

PREVIEW_REMOVALS = f"""
WITH {ROWS_PER_KEY}
SELECT * FROM rows_per_key SEMI JOIN paper_removals USING (api_name, api_id)
"""

ERASURE_RECEIPTS = f"""
WITH {ROWS_PER_KEY}
SELECT api_name, api_id, count(*) AS requests,
       coalesce(max(paper_rows + author_rows + journal_rows), 0) AS rows_before,
       0::BIGINT AS rows_after
FROM paper_removals LEFT JOIN rows_per_key USING (api_name, api_id)
GROUP BY api_name, api_id
"""

LEADERBOARDS_AFTER_REMOVALS = f"""
WITH kept_papers AS (FROM stored_papers ANTI JOIN paper_removals USING (api_name, api_id)),
kept_authors AS (FROM stored_authors), kept_journals AS (FROM stored_journals),
{monthly_leaders_cte("kept")}
SELECT kind, month_start, rank, name, issn, count FROM leaders
"""

UPSERT_PAPER_METADATA = f"""
WITH RECURSIVE {WORKS},
latest AS (SELECT * FROM works QUALIFY seq = max(seq) OVER (PARTITION BY api_name, api_id)),
{admission_cte("latest")}
SELECT api_name, api_id, p.title, coalesce(w.doi, p.doi) AS doi, p.published_date,
       coalesce(w.publisher, p.publisher) AS publisher,
       if(coalesce(w.doi, p.doi) IS DISTINCT FROM p.doi
          OR coalesce(w.publisher, p.publisher) IS DISTINCT FROM p.publisher,
          'updated', 'unchanged') AS action
FROM stored_papers p LEFT JOIN latest w USING (api_name, api_id)
UNION ALL
SELECT api_name, api_id, title, doi, published_date, publisher, 'inserted' FROM accepted
"""

REPAIR_LEGACY_ROWS = """
WITH moves AS (
    SELECT api_name, api_id, 'arxiv' AS new_name FROM stored_papers
    WHERE api_name = 'core' AND regexp_matches(api_id, 'v[0-9]+$')
      AND api_id NOT IN (SELECT api_id FROM stored_papers WHERE api_name = 'arxiv')
),
children AS (
    SELECT coalesce(new_name, api_name) AS api_name, api_id,
           count(*) FILTER (kind = 'author' AND name <> 'NaN') AS authors,
           count(*) FILTER (kind = 'journal' AND name <> 'NaN') AS journals,
           count(*) FILTER (issn <> 'NaN') AS issns
    FROM (SELECT *, 'journal' AS kind FROM stored_journals
          UNION ALL BY NAME SELECT *, 'author' AS kind FROM stored_authors)
    LEFT JOIN moves USING (api_name, api_id)
    GROUP BY 1, 2
),
repaired AS (
    SELECT coalesce(new_name, api_name) AS api_name, api_id, nullif(doi, 'NaN') AS doi,
           nullif(publisher, 'NaN') AS publisher, new_name IS NOT NULL AS retagged
    FROM stored_papers LEFT JOIN moves USING (api_name, api_id)
)
SELECT repaired.*, coalesce(authors, 0) AS named_authors, coalesce(journals, 0) AS named_journals,
       coalesce(issns, 0) AS issn_rows
FROM repaired LEFT JOIN children USING (api_name, api_id)
"""

_VIOLATIONS = {
    "paper_repeated_title": "count(title) - count(DISTINCT title) FROM stored_papers",
    "paper_null_title": "count(*) FROM stored_papers WHERE title IS NULL",
    "paper_null_date": "count(*) FROM stored_papers WHERE published_date IS NULL",
    "paper_nan_text": "count(*) FROM stored_papers WHERE doi = 'NaN' OR publisher = 'NaN'",
    "paper_without_author": """count(*)
        FROM stored_papers ANTI JOIN stored_authors USING (api_name, api_id)""",
    "author_orphan": """count(*)
        FROM stored_authors ANTI JOIN stored_papers USING (api_name, api_id)""",
    "journal_orphan": """count(*)
        FROM stored_journals ANTI JOIN stored_papers USING (api_name, api_id)""",
    "author_repeated_row": "count(*) - count(DISTINCT whole_row) FROM stored_authors whole_row",
    "journal_repeated_row": "count(*) - count(DISTINCT whole_row) FROM stored_journals whole_row",
    "keyword_not_monday": "count(*) FROM stored_keywords WHERE isodow(week_start_date) <> 1",
    "keyword_bad_share": """count(*) FROM stored_keywords
        WHERE week_percentage IS NULL OR week_percentage NOT BETWEEN 0 AND 100""",
}

STORE_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{check_name}' AS check_name, count(*) AS checked, (SELECT {violations_sql}) AS violations
        FROM {STORE_TO_INPUT_TABLE[check_name.split("_")[0]]}"""
    for check_name, violations_sql in _VIOLATIONS.items()
)
