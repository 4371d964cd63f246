"""DuckDB SQL equivalents of the `news` queries."""

from slabhouse.queries.shared_sql import FEEDS_CTES, SECTIONS_CTES, STEEL_CTES

# Items from both sources with category and sentiment. Section pages load first, so their source_no is lower.
CLASSIFIED_ITEMS_CTES = rf"""
{SECTIONS_CTES}, {FEEDS_CTES},
texts AS (
    SELECT *, lower(coalesce(title, '') || ' ' || coalesce(summary, '')) AS content FROM (
        SELECT 1 AS source_no, fetched_at, fetch_id, item_no, link, title, summary, time_key FROM section_items
        UNION ALL SELECT 2, fetched_at, fetch_id, item_no, link, title, description, time_key FROM feed_items)),
matched AS (
    SELECT *,
        list_filter(
            ['Wirtschaft', 'Industrie', 'Stahl', 'Energiepreise', 'Rohstoffe', 'Infrastruktur', 'Export',
             'Import', 'Zölle', 'Inflation', 'Arbeitsmarkt', 'Konjunktur', 'BIP', 'Stahlindustrie',
             'Auftragslage', 'Aufschwung', 'Rezession', 'Wirtschaftswachstum'],
            lambda word: contains(content, lower(word))) AS keywords,
        list_transform(
            regexp_extract_all(content, '\pL+'),
            lambda word: CASE word
                WHEN 'gut' THEN 7 WHEN 'stark' THEN 5 WHEN 'stabil' THEN 3 WHEN 'leicht' THEN 1
                WHEN 'knapp' THEN -1 WHEN 'teuer' THEN -3 WHEN 'schwach' THEN -5 WHEN 'schlecht' THEN -7
            END) AS tenths
    FROM texts),
rated AS (
    SELECT *,
        CASE WHEN keywords[1] IN ('Wirtschaft', 'Industrie', 'Stahl') THEN 'Wirtschafts- und Handelspolitik'
             WHEN keywords[1] IN ('Energiepreise', 'Rohstoffe') THEN 'Energie- und Klimapolitik'
             WHEN keywords[1] = 'Infrastruktur' THEN 'Verkehrs- und Infrastrukturpolitik'
             WHEN keywords[1] IN ('Export', 'Import', 'Zölle') THEN 'Außenhandelspolitik'
             ELSE 'Sonstiges' END AS category,
        list_count(tenths)::INT AS hits,
        CASE WHEN list_sum(tenths) > hits THEN 'positiv' WHEN list_sum(tenths) < -hits THEN 'negativ'
             ELSE 'neutral' END AS sentiment
    FROM matched),
accepted AS (
    SELECT * FROM rated WHERE source_no = 1 AND time_key IS NOT NULL
    UNION ALL SELECT * FROM rated WHERE source_no = 2
    QUALIFY len(keywords) > 0 AND bool_and(
        title || summary || link IS NOT NULL AND (len(keywords) = 0 OR time_key IS NOT NULL)
    ) OVER (PARTITION BY fetch_id))"""

# Query template for the news table after upserting the accepted items from the given sources.
ARTICLES = """
SELECT link, first_value(title) OVER applied AS title, summary, category, sentiment, time_key,
    first_value(fetched_at) OVER applied AS first_seen, fetched_at AS last_seen
FROM accepted WHERE source_no IN ({sources})
WINDOW applied AS (PARTITION BY link ORDER BY source_no, fetched_at, fetch_id, item_no)
QUALIFY lead(link) OVER applied IS NULL"""

_NEWS_TABLE = f"SELECT * EXCLUDE (first_seen, last_seen) FROM ({ARTICLES})"

SECTION_PAGE_ITEMS = f"""
WITH {SECTIONS_CTES} SELECT fetch_id, item_no, title, link, summary, date_text FROM section_items"""

SECTION_ITEM_DATES = f"""
WITH {SECTIONS_CTES}
SELECT fetch_id, item_no, date_text, published_on, time_key, published_on IS NULL AS rejected
FROM section_items"""

FEED_ITEMS = f"WITH {FEEDS_CTES} SELECT * EXCLUDE (fetched_at) FROM feed_items"

NEWS_KEYWORD_FILTER = f"""
WITH {CLASSIFIED_ITEMS_CTES}
SELECT fetch_id, item_no, link, len(keywords)::INT AS keyword_count FROM rated
WHERE source_no = 2 AND len(keywords) > 0"""

NEWS_CATEGORY = f"""
WITH {CLASSIFIED_ITEMS_CTES}
SELECT fetch_id, item_no, if(category = 'Sonstiges', NULL, keywords[1]) AS keyword, category
FROM rated WHERE source_no = 2"""

NEWS_SENTIMENT = f"""
WITH {CLASSIFIED_ITEMS_CTES}
SELECT fetch_id, item_no, hits, coalesce(list_avg(tenths) / 10, 0) AS polarity, sentiment
FROM rated WHERE source_no = 2"""

SECTION_NEWS_LOAD = f"WITH {CLASSIFIED_ITEMS_CTES} {_NEWS_TABLE.format(sources='1')}"

FEED_NEWS_LOAD = f"WITH {CLASSIFIED_ITEMS_CTES} {_NEWS_TABLE.format(sources='2')}"

NEWS_JOB = f"WITH {CLASSIFIED_ITEMS_CTES} {_NEWS_TABLE.format(sources='1, 2')}"

NEWS_MARKET_CONTEXT = f"""
WITH {STEEL_CTES},
mood AS (
    SELECT time_key[:10]::DATE AS news_date, category, count(*) AS articles,
        count(*) FILTER (sentiment = 'positiv') AS positive, count(*) FILTER (sentiment = 'negativ') AS negative
    FROM ({NEWS_JOB}) GROUP BY ALL),
priced AS (
    SELECT *,
        (SELECT arg_max(price, time_key) FROM steel_prices WHERE quoted_at::DATE <= news_date) AS steel_price,
        (SELECT arg_max(price, time_key) FROM steel_prices WHERE quoted_at::DATE <= news_date - 7)
            AS price_week_before
    FROM mood)
SELECT *, steel_price / price_week_before - 1 AS week_change FROM priced"""
