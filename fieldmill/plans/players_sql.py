"""Reference SQL (DuckDB dialect) for the player cleaning reports, over a view ``players``."""

_COLS = ["name", "age", "nationality", "club", "preferred_foot", "player_position", "overall", "wage"]


def _missing(c: str) -> str:
    return f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '' OR lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) = 'nan') AS {c}"


PLAYER_MISSING_PROFILE_SQL = "SELECT " + ", ".join(_missing(c) for c in _COLS) + " FROM players"

PLAYER_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS col_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM players" for c in _COLS
)

PLAYER_DEDUP_CASEFOLD_SQL = """
SELECT DISTINCT lower(name) AS name, age, lower(nationality) AS nationality, lower(club) AS club,
       lower(preferred_foot) AS preferred_foot, lower(player_position) AS player_position, overall, wage
FROM players
WHERE name IS NOT NULL AND age IS NOT NULL AND nationality IS NOT NULL AND club IS NOT NULL
  AND preferred_foot IS NOT NULL AND player_position IS NOT NULL AND overall IS NOT NULL AND wage IS NOT NULL
"""

PLAYER_AGE_BANDS_SQL = f"""
WITH d AS ({PLAYER_DEDUP_CASEFOLD_SQL}), a AS (SELECT try_cast(age AS DOUBLE) AS v FROM d)
SELECT CASE WHEN v IS NULL OR isnan(v) THEN NULL WHEN v < 20 THEN '0-19' WHEN v < 30 THEN '20-29'
            WHEN v < 36 THEN '30-35' ELSE '36+' END AS age_group, count(*) AS players
FROM a GROUP BY 1
"""
