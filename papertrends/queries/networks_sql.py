"""DuckDB SQL equivalents of the queries in `networks`."""

import string

from papertrends.queries.shared_sql import PAPERS

_AUTHORSHIPS = """
    authorships AS (
        SELECT DISTINCT api_name, api_id, name FROM stored_authors WHERE name NOT IN ('', 'NaN')
    )"""

# Connected components of `links` (node, link): propagate each component's minimum node as `label`.
_COMPONENTS = """
    labels(node, label) USING KEY (node) AS (
        SELECT DISTINCT node, node FROM links
        UNION ALL
        SELECT links.node, min(offer)
        FROM (SELECT link, min(label) AS offer FROM labels JOIN links USING (node) GROUP BY link)
        JOIN links USING (link)
        JOIN recurring.labels AS known ON known.node = links.node AND offer < known.label
        GROUP BY links.node
    )"""


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


PREPRINT_PUBLISHED_LINKS = f"""
WITH {PAPERS}
SELECT pre.api_id AS preprint_id, pub.api_id AS published_id,
       count(*) OVER (PARTITION BY pre.api_id) AS matches,
       (pub.published_date - pre.published_date)::INT AS lag_days,
       (SELECT min(name) FROM stored_journals j
        WHERE j.api_name = 'core' AND j.api_id = pub.api_id AND name <> 'NaN') AS journal
FROM papers pre JOIN papers pub ON pre.tokens = pub.tokens AND pre.api_id <> pub.api_id
WHERE pre.api_name = 'arxiv' AND pub.api_name = 'core' AND len(pre.tokens) > 0
QUALIFY row_number() OVER (
    PARTITION BY pre.api_id ORDER BY pub.published_date NULLS LAST, pub.api_id) = 1
"""

# `members`: each paper as a `node`, numbered oldest first, with group `label` and canonical paper.
PAPER_GROUPS = f"""{PAPERS},
nodes AS (
    SELECT *, row_number() OVER (ORDER BY published_date NULLS LAST, api_name, api_id) AS node
    FROM papers
),
links AS (
    SELECT node, 'self ' || node AS link FROM nodes
    UNION ALL SELECT node, 'title ' || array_to_string(tokens, ' ') FROM nodes WHERE len(tokens) > 0
    UNION ALL SELECT node, 'doi ' || {_ascii_lower("doi")} FROM nodes WHERE doi NOT IN ('', 'NaN')
    UNION ALL SELECT node, 'id ' || regexp_replace(api_id, 'v[0-9]+$', '') FROM nodes
              WHERE regexp_matches(api_id, 'v[0-9]+$')
), {_COMPONENTS},
members AS (
    SELECT paper.*, label, head.api_name AS lead_api_name, head.api_id AS lead_api_id,
           count(*) OVER (PARTITION BY label) AS group_size
    FROM nodes paper JOIN labels USING (node) JOIN nodes head ON head.node = label
)"""

PAPER_IDENTITY_GROUPS = f"""
WITH RECURSIVE {PAPER_GROUPS}
SELECT api_name, api_id, lead_api_name, lead_api_id, group_size FROM members
"""

JOURNAL_IDENTITY_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT *, name AS node, ltrim(replace(nullif(issn, 'NaN'), '-', ''), '0') AS code
    FROM stored_journals WHERE name NOT IN ('', 'NaN')
),
links AS (
    SELECT DISTINCT node, 'name ' || {_ascii_lower("name")} AS link FROM named
    UNION ALL SELECT DISTINCT node, 'issn ' || code FROM named WHERE code <> ''
), {_COMPONENTS},
members AS (
    SELECT name, label, count(*) AS name_rows FROM named JOIN labels USING (node) GROUP BY ALL
)
SELECT name, name_rows,
       first(name) OVER (PARTITION BY label ORDER BY name_rows DESC, name) AS lead_name,
       count(*) OVER (PARTITION BY label) AS group_names, group_papers
FROM members
JOIN (SELECT label, count(DISTINCT (api_name, api_id)) AS group_papers
      FROM named JOIN labels USING (node) GROUP BY ALL) USING (label)
"""

COAUTHOR_PAIRS = f"""
WITH {_AUTHORSHIPS}
SELECT a.name AS name_a, b.name AS name_b, count(*) AS papers, min(published_date) AS first_date,
       max(published_date) AS last_date
FROM authorships a JOIN authorships b USING (api_name, api_id)
JOIN stored_papers USING (api_name, api_id)
WHERE a.name < b.name
GROUP BY ALL HAVING count(*) > 1
"""

COAUTHOR_COMPONENTS = f"""
WITH RECURSIVE {_AUTHORSHIPS},
links AS (SELECT name AS node, [api_name, api_id] AS link FROM authorships), {_COMPONENTS}
SELECT node AS name, label AS community, community_authors, community_papers
FROM labels
JOIN (SELECT label, count(DISTINCT node) AS community_authors,
             count(DISTINCT link) AS community_papers
      FROM links JOIN labels USING (node) GROUP BY ALL) USING (label)
"""

_SCORE_STEPS = ", ".join(f"""scores_{step + 1} AS MATERIALIZED (
        SELECT name, count(*) AS papers, 0.15::DOUBLE + 0.85::DOUBLE * sum(share) AS score
        FROM (SELECT name, avg(score / papers) OVER (PARTITION BY api_name, api_id) AS share
              FROM authorships JOIN scores_{step} USING (name))
        GROUP BY name)""" for step in range(10))

AUTHOR_INFLUENCE = f"""
WITH {_AUTHORSHIPS},
scores_0 AS (SELECT name, count(*) AS papers, 1::DOUBLE AS score FROM authorships GROUP BY name),
{_SCORE_STEPS}
SELECT * FROM scores_10
"""
