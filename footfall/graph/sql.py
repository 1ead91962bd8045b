"""DuckDB SQL reference implementations of the graph queries, used to verify results in tests."""

from __future__ import annotations

from footfall.operators.sql import REFERER_HOST, lowered

_PAGE_GRAPH = """
visits AS MATERIALIZED (
    SELECT event, path, nullif(host, '') || nullif(path, '') AS page_url,
        regexp_extract(referer, '^(?:https?://)?([^?#]*)', 1) AS came_from
    FROM (SELECT DISTINCT * FROM ui_events)
), known AS MATERIALIZED (SELECT DISTINCT page_url FROM visits WHERE page_url IS NOT NULL),
moves AS MATERIALIZED (SELECT * FROM visits WHERE came_from IN (SELECT page_url FROM known)),
links AS MATERIALIZED (SELECT DISTINCT came_from, page_url FROM moves WHERE came_from <> page_url)
"""

_RANK_STEPS = ", ".join(f"""rank_{step + 1} AS MATERIALIZED (
        SELECT page_url, in_links, out_links, 0.15 / count(*) OVER () + 0.85 * (
            coalesce(received, 0) + sum(if(out_links = 0, score, 0)) OVER () / count(*) OVER ()
        ) AS score
        FROM rank_{step} LEFT JOIN (
            SELECT links.page_url, sum(score / out_links) AS received
            FROM links JOIN rank_{step} sender ON sender.page_url = came_from GROUP BY 1
        ) USING (page_url)
    )""" for step in range(20))

PAGE_RANK_SQL = f"""
WITH {_PAGE_GRAPH}, rank_0 AS MATERIALIZED (
    SELECT page_url, (SELECT count(*) FROM links WHERE links.page_url = known.page_url) AS in_links,
        (SELECT count(*) FROM links WHERE came_from = known.page_url) AS out_links,
        1 / count(*) OVER () AS score
    FROM known
), {_RANK_STEPS}
SELECT * FROM rank_20
"""

CLICK_DEPTH_SQL = f"""
WITH RECURSIVE {_PAGE_GRAPH}, reached (page_url, depth, nearest_home) USING KEY (page_url) AS (
    SELECT DISTINCT page_url, 0, page_url FROM visits WHERE path = '/' AND page_url IS NOT NULL
    UNION ALL
    SELECT links.page_url, min(depth) + 1, min(nearest_home)
    FROM reached JOIN links ON came_from = reached.page_url
    WHERE links.page_url NOT IN (SELECT page_url FROM recurring.reached) GROUP BY 1
)
SELECT * FROM known LEFT JOIN reached USING (page_url)
"""

HOST_COMPONENTS_SQL = f"""
WITH RECURSIVE referrals AS (
    SELECT DISTINCT {lowered("host")} AS host, {REFERER_HOST} AS other
    FROM ui_events WHERE host <> ''
), inside AS (SELECT * FROM referrals WHERE other IN (SELECT host FROM referrals)),
joined AS (SELECT host, other FROM inside UNION SELECT other, host FROM inside),
connected (host, member) AS (
    SELECT host, host FROM referrals
    UNION SELECT joined.other, member FROM connected JOIN joined USING (host)
)
SELECT host, min(member) AS group_host, count(*) AS group_size FROM connected GROUP BY host
"""

_PROBABILITY_STEPS = ", ".join(f"""worth_{step + 1} AS MATERIALIZED (
        SELECT came_from AS page_url, count(*) AS move_count, avg(
            CASE event WHEN 'ValidateClickToGive' THEN 1 WHEN 'ThirdPartyClick' THEN 0
                ELSE coalesce(chance, 0) END
        ) AS chance
        FROM moves LEFT JOIN worth_{step} USING (page_url) GROUP BY came_from
    )""" for step in range(10))

DONATION_PROBABILITIES_SQL = f"""
WITH {_PAGE_GRAPH}, worth_0 AS (SELECT page_url, 0::DOUBLE AS chance FROM known), {_PROBABILITY_STEPS}
SELECT page_url, coalesce(move_count, 0) AS move_count, coalesce(chance, 0) AS donation_chance
FROM known LEFT JOIN worth_10 USING (page_url)
"""
