"""Shared pieces of the DuckDB SQL stating the expected result that tests compare jobs against.

DuckDB has no NFKD normalization. Its accent stripping plus deleting non-ASCII
characters equals the fold for accented letters; the compatibility characters
whose NFKD form keeps ASCII letters (ligatures fi and fl, the ellipsis, one
half, the trade mark sign and the no-break space) are spelled out first.
"""

from __future__ import annotations


def fold_sql(x: str) -> str:
    """DuckDB expression folding text ``x`` to ASCII."""
    spelled = (
        f"replace(replace(replace(replace(replace(replace({x}, 'ﬁ', 'fi'), 'ﬂ', 'fl'), '…', '...'), "
        f"'½', '12'), '™', 'TM'), chr(160), ' ')"
    )
    return f"regexp_replace(strip_accents({spelled}), '[^\\x01-\\x7F]', '', 'g')"


CURRENT_ITEMS_CTE = """cur AS (
  SELECT * FROM feed_items
  QUALIFY row_number() OVER (
    PARTITION BY kind, item_id
    ORDER BY updated_at DESC NULLS LAST, fetched_at DESC, run_id DESC, page_no DESC) = 1
)"""

FIRST_LANDING_CTE = """first AS (
  SELECT * FROM feed_items
  QUALIFY row_number() OVER (PARTITION BY kind, item_id ORDER BY fetched_at, run_id, page_no) = 1
)"""

# Site names of the dimension after the catalog load.
DIM_NAMES_CTE = """dim_names AS (
  SELECT name FROM source_dim WHERE name IS NOT NULL
  UNION SELECT unnest(news_sites) AS name FROM site_catalog
)"""

TOPIC_CASE = """CASE
    WHEN contains(s, 'launch') OR contains(s, 'falcon') OR contains(s, 'rocket') OR contains(s, 'mission')
      OR contains(s, 'spaceship') THEN 1
    WHEN contains(s, 'satellite') OR contains(s, 'starlink') OR contains(s, 'telecom') OR contains(s, 'gps')
      OR contains(s, 'navigation') THEN 2
    WHEN contains(s, 'propulsion') OR contains(s, 'fuel') OR contains(s, 'materials') OR contains(s, 'ai')
      OR contains(s, 'robotics') THEN 3
    WHEN contains(s, 'black hole') OR contains(s, 'exoplanet') OR contains(s, 'big bang')
      OR contains(s, 'cosmology') THEN 4
    WHEN contains(s, 'contract') OR contains(s, 'funding') OR contains(s, 'investment')
      OR contains(s, 'merger') THEN 5
    WHEN contains(s, 'ufo') OR contains(s, 'uap') OR contains(s, 'alien')
      OR contains(s, 'extraterrestrial') THEN 6
    WHEN contains(s, 'law') OR contains(s, 'treaty') OR contains(s, 'security') OR contains(s, 'debris') THEN 7
    ELSE 8 END"""

TOPIC_NAMES_CTE = """topics(topic_id, name) AS (VALUES
  (1, 'Space Launches and Missions'), (2, 'Satellites and Telecommunications'),
  (3, 'Aerospace Development and Technology'), (4, 'Astronomy and Space Science'),
  (5, 'Space Industry and Economy'), (6, 'Space Phenomena and Controversies'),
  (7, 'Space Policies and Regulations'), (8, 'Others'))"""

# Facts of all kinds with the folded summary's topic: current items whose site
# name is a dimension name.
FACTS_CTES = f"""{CURRENT_ITEMS_CTE},
{DIM_NAMES_CTE},
{TOPIC_NAMES_CTE},
facts AS (
  SELECT kind, item_id, source, published_at, summary, {TOPIC_CASE} AS topic_id
  FROM (SELECT c.kind, c.item_id, c.news_site AS source, c.published_at, c.summary,
               lower({fold_sql('c.summary')}) AS s
        FROM cur c WHERE c.news_site IN (SELECT name FROM dim_names))
)"""

# Keywords of each fact (kind, item_id, keyword), one row per distinct keyword.
FACT_KEYWORDS_CTE = f"""fact_kw AS (
  SELECT DISTINCT kind, item_id, tok AS keyword FROM (
    SELECT kind, item_id, unnest(regexp_extract_all(lower({fold_sql('summary')}), '[a-z0-9_]{{2,}}')) AS tok
    FROM facts)
  WHERE tok NOT IN (SELECT lower(trim(word)) FROM stop_words WHERE word IS NOT NULL)
)"""
