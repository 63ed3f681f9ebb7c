"""DuckDB SQL equivalents of the queries in `pages`. JSON only, as DuckDB has no XML parser."""

from papertrends.queries.shared_sql import HITS, votes

SCAN_JSON_WORKS = f"""
WITH {HITS}
SELECT page_id, position, id, title, doi, publishedDate AS published, publisher,
       language IS NOT NULL AS has_language, language.code AS language_code,
       coalesce(list_aggr(list_transform(authors, lambda it: it.name), 'string_agg', '; '), '')
           AS authors,
       coalesce(len(hits.authors), 0)::INT AS n_authors,
       coalesce(len(identifiers), 0)::INT AS n_identifiers,
       coalesce(len(journals), 0)::INT AS n_journals
FROM hits
"""

DECLARED_VS_DETECTED_LANGUAGE = f"""
WITH {HITS}, {votes("hits")}
SELECT declared, count(*) AS hits, count(*) FILTER (is_english) AS english_titles,
       english_titles / count(*) AS english_share,
       declared IN ('(none)', 'en') AS passes_declared_filter
FROM (
    SELECT title, if(language IS NULL, '(none)', coalesce(language.code, '(no code)')) AS declared
    FROM hits
)
LEFT JOIN votes USING (title)
GROUP BY declared
"""
