"""DuckDB reference SQL for the queries in `works`."""

from papertrends.queries.shared_sql import (
    ISSN,
    WORKS,
    admission_cte,
    first_wins_cte,
    votes,
)


def _unnest_sql(table: str, array_column: str, alias: str) -> str:
    position = f"(generate_subscripts({array_column}, 1) - 1)::INT AS position"
    return f"(SELECT *, unnest({array_column}) AS {alias}, {position} FROM {table})"


PAPER_TABLE = f"""
WITH {WORKS}
SELECT seq, api_name, api_id, title, doi, published_date,
       date_trunc('week', published_date)::DATE AS week_start_date,
       week_start_date + 6 AS week_end_date, publisher
FROM works
"""

AUTHOR_TABLE = f"""
SELECT seq, position, api_name, id AS api_id, name
FROM {_unnest_sql("staged_works", "authors", "name")}
"""

JOURNAL_TABLE = f"""
SELECT seq, position, api_name, id AS api_id, {ISSN} AS issn, journal.title AS name
FROM {_unnest_sql("staged_works", "journals", "journal")}
"""

FILTER_ENGLISH_TITLES = f"""
WITH {votes("staged_works")}
SELECT seq, api_name, id, title, english_votes, other_votes
FROM staged_works JOIN votes USING (title)
WHERE is_english
"""

REJECT_STORED_PAPERS = """
SELECT seq, api_name, id,
       CASE WHEN id IS NULL THEN 'no_id' WHEN has_key AND has_title THEN 'key_and_title'
            WHEN has_key THEN 'key' WHEN has_title THEN 'title' ELSE 'new' END AS verdict
FROM (
    SELECT *,
           EXISTS (FROM stored_papers p WHERE p.api_name = w.api_name AND p.api_id = w.id) has_key,
           EXISTS (FROM stored_papers p WHERE p.title = w.title) has_title
    FROM staged_works w
)
"""

DEDUP_FIRST_WINS = f"""
WITH RECURSIVE {WORKS}, {first_wins_cte("works")}
SELECT w.seq, w.api_name, w.id, w.seq IN (SELECT seq FROM accepted) AS accepted,
       CASE WHEN w.id IS NOT NULL THEN least(k.seq, t.seq) END AS blocked_by
FROM works w
LEFT JOIN accepted k ON k.api_name = w.api_name AND k.id = w.id AND k.seq < w.seq
LEFT JOIN accepted t ON t.title = w.title AND t.seq < w.seq
"""

CHILDREN_OF_ACCEPTED = f"""
WITH RECURSIVE {WORKS}, {admission_cte("works")}
SELECT api_name, api_id, 'author' AS kind, position, name, NULL::VARCHAR AS issn
FROM {_unnest_sql("accepted", "authors", "name")}
UNION ALL
SELECT api_name, api_id, 'journal', position, journal.title, {ISSN}
FROM {_unnest_sql("accepted", "journals", "journal")}
"""

WORKS_JSON_ROUNDTRIP = """
SELECT seq, api_name, id, title, doi, published, publisher, len(authors)::INT AS n_authors,
       len(identifiers)::INT AS n_identifiers, len(journals)::INT AS n_journals,
       authors[-1] AS last_author, identifiers[-1].identifier AS last_identifier,
       journals[-1].identifiers[-1] AS last_journal_code
FROM staged_works
"""

FLAT_TABLES_CSV_ROUNDTRIP = f"""
WITH {WORKS}
SELECT 'paper' AS table_name, seq, id, title AS label, doi AS code, published, publisher FROM works
UNION ALL
SELECT 'author', seq, id, name, NULL, NULL, NULL FROM {_unnest_sql("works", "authors", "name")}
UNION ALL
SELECT 'journal', seq, id, journal.title, {ISSN}, NULL, NULL
FROM {_unnest_sql("works", "journals", "journal")}
"""
