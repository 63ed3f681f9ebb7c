"""Explicit schema definitions. The library never relies on schema inference."""

JSON_SOURCE = "core"
ATOM_SOURCE = "arxiv"

WEEK_COLUMN = "week_start_date"
MONTH_COLUMN = "month_start"

PAPER_KEY = ["api_name", "api_id"]
KEYWORD_KEY = [WEEK_COLUMN, "word"]

IDENTIFIERS_TYPE = "array<struct<identifier: string, type: string>>"
JOURNALS_TYPE = "array<struct<title: string, identifiers: array<string>>>"

PAGE_SCHEMA = "page_id bigint, run_date date, fetched_at timestamp_ntz, http_status int, body string"

WORK_SCHEMA = (
    "seq bigint, api_name string, id string, title string, doi string, published string, "
    f"publisher string, authors array<string>, identifiers {IDENTIFIERS_TYPE}, journals {JOURNALS_TYPE}, "
    "staged_at timestamp_ntz"
)

PAPER_SCHEMA = (
    "api_name string, api_id string, title string, doi string, published_date date, "
    "publisher string"
)
AUTHOR_SCHEMA = "api_name string, api_id string, name string"
JOURNAL_SCHEMA = "api_name string, api_id string, issn string, name string"
KEYWORD_SCHEMA = (
    "week_start_date date, n int, word string, count bigint, week_percentage double"
)

REMOVAL_SCHEMA = "api_name string, api_id string, requested_at timestamp_ntz"
LABELLED_TITLE_SCHEMA = "title_id bigint, title string, lang string, fold int"
STOP_WORD_SCHEMA = "lang string, word string"
LANGUAGE_PROFILE_SCHEMA = (
    "lang string, feature string, count bigint, weight double, unseen_weight double"
)

INPUT_TABLES = {
    "json_pages": PAGE_SCHEMA,
    "atom_pages": PAGE_SCHEMA,
    "staged_works": WORK_SCHEMA,
    "stored_papers": PAPER_SCHEMA,
    "stored_authors": AUTHOR_SCHEMA,
    "stored_journals": JOURNAL_SCHEMA,
    "stored_keywords": KEYWORD_SCHEMA,
    "paper_removals": REMOVAL_SCHEMA,
    "labelled_titles": LABELLED_TITLE_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
}

# Maps each store table to the input table holding its data from previous runs.
STORE_TO_INPUT_TABLE = {
    "paper": "stored_papers",
    "author": "stored_authors",
    "journal": "stored_journals",
    "keyword": "stored_keywords",
}


def column_names(flat_schema: str) -> list[str]:
    """Return the column names of a DDL schema string with no nested types."""
    return [field.split()[0] for field in flat_schema.split(",")]
