"""DuckDB reference SQL for the `fetches` query."""

from slabhouse.queries.news_sql import CLASSIFIED_ITEMS_CTES
from slabhouse.queries.shared_sql import POWER_CTES, STEEL_CTES

FETCH_OUTCOME_REPORT = rf"""
WITH {POWER_CTES}, {STEEL_CTES}, {CLASSIFIED_ITEMS_CTES},
outcomes AS (
    SELECT kind, w.fetched_at::DATE AS fetch_date, fetch_id,
        CASE WHEN http_status IS DISTINCT FROM 200 OR body IS NULL THEN 'failed'
             WHEN kind = 'steel_price' THEN s.outcome
             WHEN kind = 'power_price' THEN CASE
                 WHEN market_id IS NULL THEN 'no_market'
                 WHEN NOT json_valid(body) THEN 'invalid_json'
                 WHEN fetch_id IN (SELECT fetch_id FROM elements) THEN 'ok' ELSE 'empty' END
             WHEN kind = 'news_section' THEN CASE
                 WHEN fetch_id IN (SELECT fetch_id FROM listed) THEN 'ok'
                 WHEN fetch_id IN (SELECT fetch_id FROM list_items) THEN 'broken' ELSE 'empty' END
             WHEN NOT regexp_matches(body, '</rss>\s*\z') THEN 'malformed'
             WHEN fetch_id IN (
                 SELECT fetch_id FROM rated
                 WHERE title || summary || link IS NULL OR (len(keywords) > 0 AND time_key IS NULL)) THEN 'incomplete'
             WHEN fetch_id IN (SELECT fetch_id FROM feed_items) THEN 'ok' ELSE 'empty' END AS outcome
    FROM web_fetches w LEFT JOIN steel_pages s USING (fetch_id)
    WHERE kind IN ('power_price', 'steel_price', 'news_section', 'news_feed'))
SELECT kind, fetch_date, outcome, count(*) AS fetches, min(fetch_id) AS first_fetch_id FROM outcomes GROUP BY ALL"""
