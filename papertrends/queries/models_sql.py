"""DuckDB SQL equivalent of the only query in `models` that can be reproduced exactly."""

from papertrends.queries.shared_sql import tokens

TRAIN_LANGUAGE_PROFILES = f"""
WITH padded AS (
    SELECT lang, ' ' || unnest({tokens("title")}) || ' ' AS text
    FROM labelled_titles WHERE lang IS NOT NULL
),
counts AS (
    SELECT lang, substr(text, pos, width) AS feature, count(*) AS count
    FROM (SELECT *, unnest([1, 2, 3]) AS width
          FROM (SELECT *, unnest(generate_series(1, length(text))) AS pos FROM padded))
    WHERE pos + width - 1 <= length(text) AND feature <> ' '
    GROUP BY ALL
)
SELECT lang, feature, count, ln((count + 1) / mass) AS weight, ln(1 / mass) AS unseen_weight
FROM (SELECT *, sum(count) OVER (PARTITION BY lang) + count(DISTINCT feature) OVER () AS mass
      FROM counts)
"""
