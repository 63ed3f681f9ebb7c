"""DuckDB reference SQL for `streams`, whose results match a single batch run over all rows."""

from papertrends.queries.keywords_sql import WEEKLY_KEYWORDS
from papertrends.queries.shared_sql import (
    GRAMS,
    MONTHLY_LEADERS,
    OWN_CHILD_COUNTS,
    ROWS_PER_KEY,
    WORKS,
    admission_cte,
)

STREAM_WEEKLY_KEYWORDS = WEEKLY_KEYWORDS

STREAM_LOAD_WORKS = f"""
WITH RECURSIVE {WORKS}, {admission_cte("works")}
SELECT api_name, api_id, seq, title, published_date, {OWN_CHILD_COUNTS} FROM accepted
"""

STREAM_SLIDING_KEYWORDS = f"""
WITH {GRAMS}
SELECT window_start, window_start + 27 AS window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word)::INT AS rank,
       word, count(*) AS count
FROM (SELECT word, week_start_date - unnest([0, 7, 14, 21]) AS window_start
      FROM grams WHERE n = 2 AND week_start_date IS NOT NULL)
GROUP BY window_start, word
QUALIFY rank <= 20
"""

STREAM_MONTHLY_LEADERBOARDS = f"""
WITH {MONTHLY_LEADERS} SELECT kind, month_start, rank, name, issn, count FROM leaders
"""

STREAM_LATE_ARRIVALS = f"""
WITH {WORKS}
SELECT api_name, week_start_date, count(*) AS works, count(*) FILTER (delay > 0) AS late_works,
       greatest(max(delay), 0)::INT AS max_days_late
FROM (SELECT api_name, date_trunc('week', published_date)::DATE AS week_start_date,
             staged_at::DATE - (week_start_date + 13) AS delay
      FROM works WHERE published_date IS NOT NULL)
GROUP BY ALL
"""

STREAM_PAPER_REMOVALS = f"""
WITH {ROWS_PER_KEY}
SELECT api_name, api_id, min(requested_at)::DATE AS first_requested, paper_rows AS papers_deleted,
       author_rows AS authors_deleted, journal_rows AS journals_deleted
FROM rows_per_key JOIN paper_removals USING (api_name, api_id)
GROUP BY ALL
"""
