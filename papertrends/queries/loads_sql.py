"""DuckDB SQL equivalents of the queries in `loads` that need no XML parser or trained model."""

from papertrends.queries.shared_sql import (
    HITS,
    OWN_CHILD_COUNTS,
    ROWS_PER_KEY,
    WORKS,
    WORK_DOI,
    admission_cte,
    valid_date_sql,
    votes,
)

INGEST_JSON_SOURCE = f"""
WITH RECURSIVE {HITS}, {votes("hits")},
kept AS (
    SELECT row_number() OVER (ORDER BY page_id, position) AS seq, 'core' AS api_name, id AS api_id,
           title, {WORK_DOI} AS doi, {valid_date_sql("publishedDate")} AS published_date, publisher,
           authors, journals
    FROM hits JOIN votes USING (title)
    WHERE is_english AND (language IS NULL OR language.code = 'en')
      AND date_trunc('week', published_date) = date_trunc('week', run_date)
), {admission_cte("kept")}
SELECT api_name, api_id, title, doi, published_date, publisher, {OWN_CHILD_COUNTS} FROM accepted
"""

LOAD_STAGED_WORKS = f"""
WITH RECURSIVE {WORKS}, {votes("works")}, {ROWS_PER_KEY},
kept AS (
    SELECT works.* FROM works JOIN votes USING (title)
    WHERE is_english AND published_date IS NOT NULL
), {admission_cte("kept")},
afterwards AS (
    SELECT api_name, api_id, title, doi, published_date, publisher, true AS is_new,
           {OWN_CHILD_COUNTS}
    FROM accepted
    UNION ALL
    SELECT api_name, api_id, title, doi, published_date, publisher, false, 0, 0 FROM stored_papers
)
SELECT a.* REPLACE (a.author_rows + coalesce(k.author_rows, 0) AS author_rows,
                    a.journal_rows + coalesce(k.journal_rows, 0) AS journal_rows)
FROM afterwards a LEFT JOIN rows_per_key k USING (api_name, api_id)
"""

REJECTED_WORKS = f"""
WITH RECURSIVE {WORKS}, {votes("works")},
kept AS (
    SELECT works.* FROM works JOIN votes USING (title)
    WHERE is_english AND published_date IS NOT NULL
), {admission_cte("kept")},
refused AS (
    SELECT w.*, w.seq IN (SELECT seq FROM kept) AS screened,
           EXISTS (FROM stored_papers p WHERE p.api_name = w.api_name AND p.api_id = w.api_id)
               AS key_stored,
           EXISTS (FROM stored_papers p WHERE p.title = w.title) AS title_stored
    FROM works w ANTI JOIN accepted USING (seq)
)
SELECT r.seq, r.api_name, r.api_id AS id, r.title,
       CASE WHEN r.api_id IS NULL THEN 'no_id' WHEN r.published_date IS NULL THEN 'bad_date'
            WHEN NOT screened THEN 'not_english'
            WHEN key_stored THEN 'stored_key' WHEN title_stored THEN 'stored_title'
            WHEN by_key.seq < r.seq THEN 'repeated_key'
            WHEN by_title.seq < r.seq THEN 'repeated_title' END AS reason,
       CASE reason WHEN 'repeated_key' THEN by_key.seq
                   WHEN 'repeated_title' THEN by_title.seq END AS blocked_by
FROM refused r
LEFT JOIN accepted by_key ON by_key.api_name = r.api_name AND by_key.api_id = r.api_id
LEFT JOIN accepted by_title ON by_title.title = r.title
"""

LOAD_RESTART_AFTER_STOP = f"""
WITH RECURSIVE batched AS (
    SELECT staged_at::DATE AS batch_date, api_name, id AS api_id, title, {OWN_CHILD_COUNTS},
           row_number() OVER (ORDER BY staged_at::DATE, staged_works.seq) AS seq
    FROM staged_works
), {admission_cte("batched")}
SELECT b.batch_date, count(*) AS works, count(a.seq) AS paper_rows,
       coalesce(sum(a.author_rows), 0)::BIGINT AS author_rows,
       coalesce(sum(a.journal_rows), 0)::BIGINT AS journal_rows
FROM batched b LEFT JOIN accepted a USING (seq)
GROUP BY ALL
"""
