"""DuckDB common table expressions (CTEs) shared by the `*_sql` modules.

They implement each rule as simply as possible and share no code with the Spark plans they validate.
Pages and feeds are parsed with regular expressions, which is only correct for markup without nested
lists or comments; the tests cover those cases with dedicated test data.
"""

from string import Template

ORDERS_CTES = """
counted_orders AS (
    SELECT * FROM customer_orders WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1),
counted_positions AS (
    SELECT * FROM order_positions WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY line_no) = 1),
sold AS (
    SELECT * EXCLUDE (line_no) FROM counted_positions JOIN counted_orders USING (order_id)),
sales AS (
    SELECT *, year(order_date) || '-Q' || quarter(order_date) AS order_quarter FROM sold
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY position_id DESC) = 1)"""

RECIPES_CTE = """
recipes AS (
    SELECT * FROM product_materials
    WHERE product_id IS NOT NULL AND material_id IS NOT NULL AND ratio IS NOT NULL
      AND extract_date = (SELECT max(extract_date) FROM product_materials))"""

PRODUCTION_FACTS_CTE = """
production_facts AS (
    SELECT * FROM production_orders WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, machine_id, date_trunc('minute', start_time)
        ORDER BY production_id DESC) = 1)"""

STOCK_CTES = """
last_entries AS (
    SELECT * FROM stock_entries
    QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY stock_id DESC) = 1),
run_day_stock AS (
    SELECT * FROM stock_entries WHERE stock_date <= DATE '2025-04-30'
    QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY stock_date DESC, stock_id DESC) = 1)"""

POINTS_CTES = r"""
split_lines AS (SELECT *, string_split(raw_line, ';') AS f FROM price_history),
read_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1] || ' ' || f[2], '\d\d\.\d\d\.\d{4} ([01]\d|2[0-3]):[0-5]\d')
             THEN try_strptime(f[1] || ' ' || f[2], '%d.%m.%Y %H:%M') END AS price_time,
        CASE WHEN regexp_full_match(f[6], '-?(\d+|\d{1,3}(\.\d{3})+)(,\d+)?')
             THEN replace(replace(f[6], '.', ''), ',', '.') END AS number
    FROM split_lines),
series AS (
    SELECT line_no, market_id, price_time, number::DOUBLE AS price, number::DECIMAL(18, 6) AS exact_price,
        row_number() OVER (PARTITION BY market_id ORDER BY price_time, line_no) - 1 AS point_no,
        count(*) OVER (PARTITION BY market_id) AS n
    FROM read_lines WHERE len(f) = 6 AND price_time IS NOT NULL AND number IS NOT NULL)"""

POWER_CTES = r"""
elements AS (
    SELECT fetch_id, fetched_at, market_id, unnest(list) AS e, generate_subscripts(list, 1)::INT AS reading_no
    FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.data[*]') AS list
          FROM web_fetches WHERE kind = 'power_price' AND http_status = 200 AND market_id IS NOT NULL)),
readings AS (
    SELECT * EXCLUDE (e), timezone('UTC', instant) AS time_utc, number::DOUBLE AS price
    FROM (SELECT *, try_cast(e ->> 'date' AS TIMESTAMPTZ) AS instant,
              CASE WHEN json_type(e -> 'value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   THEN e ->> 'value' END AS number
          FROM elements WHERE regexp_matches(e ->> 'date', 'T.*(Z|[+-]\d\d(:?\d\d)?)$'))
    WHERE instant IS NOT NULL),
spanned_hours AS (
    SELECT fetch_id, fetched_at, market_id,
        unnest(generate_series(date_trunc('hour', min(time_utc)), max(time_utc), INTERVAL 1 HOUR)) AS hour_utc
    FROM readings GROUP BY fetch_id, fetched_at, market_id),
power_hours AS (
    SELECT h.*, timezone('Europe/Vienna', timezone('UTC', hour_utc)) AS hour_local,
        count(price) AS readings, avg(price) AS price,
        (sum(number::DECIMAL(18, 6)) * 1000000)::HUGEINT AS millionths
    FROM spanned_hours h
    LEFT JOIN readings r ON r.fetch_id = h.fetch_id AND date_trunc('hour', time_utc) = hour_utc
    GROUP BY ALL),
power_prices AS (
    SELECT *, strftime(hour_local, '%Y-%m-%d:%H-00') AS time_key FROM power_hours
    QUALIFY row_number() OVER (
        PARTITION BY market_id, hour_local ORDER BY fetched_at DESC, fetch_id DESC, hour_utc DESC) = 1)"""

STEEL_CTES = r"""
charts AS (
    SELECT *, list_filter(
        list_transform(
            regexp_extract_all(body, '(?is)<script[^>]*>(.*?)</script>', 1),
            lambda script: regexp_extract(script, '(?s)\bTEChartsMeta\s*=\s*(\[.*?\]);', 1)),
        lambda found: found <> '')[1] AS chart
    FROM web_fetches WHERE kind = 'steel_price'),
steel_pages AS (
    SELECT fetch_id, fetched_at,
        CASE WHEN http_status IS DISTINCT FROM 200 OR body IS NULL THEN 'failed'
             WHEN chart IS NULL THEN 'no_chart_data'
             WHEN NOT json_valid(chart) THEN 'invalid_json'
             WHEN coalesce(try_cast((chart -> '$[0].value')::VARCHAR AS DOUBLE), 0) = 0 THEN 'no_value'
             ELSE 'ok' END AS outcome,
        CASE WHEN outcome = 'ok' THEN (chart ->> '$[0].value')::DOUBLE END AS price
    FROM charts),
steel_quotes AS (
    SELECT *, timezone('Europe/Berlin', timezone('UTC', fetched_at)) AS quoted_at
    FROM steel_pages WHERE outcome = 'ok'),
steel_prices AS (
    SELECT *, strftime(quoted_at, '%Y-%m-%d:%H-00') AS time_key FROM steel_quotes
    QUALIFY row_number() OVER (PARTITION BY time_key ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""

GERMAN_MONTHS = """['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni',
    'Juli', 'August', 'September', 'Oktober', 'November', 'Dezember']"""


def _trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def _decode_entities(expr: str) -> str:
    for entity, character in (
        ("lt", "<"),
        ("gt", ">"),
        ("quot", '"'),
        ("#39", "''"),
        ("amp", "&"),
    ):
        expr = f"replace({expr}, '&{entity};', '{character}')"
    return expr


def _extract_tag_content(markup: str, tag: str) -> str:
    return (
        rf"regexp_extract_all({markup}, '(?s)<{tag}(?:\s[^>]*)?>(.*?)</{tag}>', 1)[1]"
    )


def _extract_html_text(markup: str) -> str:
    text_nodes = f"list_transform(regexp_split_to_array({markup}, '<[^>]*>'), lambda t: {_trim(_decode_entities('t'))})"
    return f"array_to_string({text_nodes}, '')"


def _extract_child_text(tag: str) -> str:
    raw = _extract_tag_content("item", tag)
    return _trim(
        f"CASE WHEN {raw} LIKE '<![CDATA[%' THEN {raw}[10:-4] ELSE {_decode_entities(raw)} END"
    )


SECTIONS_CTES = Template(r"""
list_items AS (
    SELECT fetch_id, fetched_at, unnest(list) AS item, generate_subscripts(list, 1)::INT AS item_no
    FROM (SELECT *, regexp_extract_all(
              array_to_string(
                  regexp_extract_all(body, '(?s)<ul class="(?:[^"]* )?loop-block(?: [^"]*)?">.*?</ul>'), ''),
              '(?s)<li[ >].*?</li>') AS list
          FROM web_fetches WHERE kind = 'news_section' AND http_status = 200)),
listed AS (
    SELECT fetch_id, fetched_at, item_no, $title AS title, $link AS link, $summary AS summary
    FROM list_items QUALIFY bool_and(link IS NOT NULL AND summary IS NOT NULL) OVER (PARTITION BY fetch_id)),
datelines AS (
    SELECT *, $date_text AS date_text,
        regexp_extract(replace($after_comma, '.', ''), '^(\d\d?)\s+(\pL+)\s+(\d{4})\z', ['d', 'm', 'y']) AS part
    FROM listed),
section_items AS (
    SELECT * EXCLUDE (part),
        try_cast(part.y || '-' || list_position($months, part.m) || '-' || part.d AS DATE) AS published_on,
        strftime(published_on, '%Y-%m-%d:01-00') AS time_key
    FROM datelines)""").substitute(
    title=_extract_html_text(
        _extract_tag_content(_extract_tag_content("item", "h2"), "a")
    ),
    link=_decode_entities(
        f"""regexp_extract_all({_extract_tag_content("item", "h2")}, '<a [^>]*href="([^"]*)"', 1)[1]"""
    ),
    summary=_extract_html_text(_extract_tag_content("item", "p")),
    date_text=_trim("split_part(summary, '|', 1)"),
    after_comma=_trim("split_part(date_text, ',', -1)"),
    months=GERMAN_MONTHS,
)

FEEDS_CTES = Template(r"""
raw_items AS (
    SELECT fetch_id, fetched_at, unnest(list) AS item, generate_subscripts(list, 1)::INT AS item_no
    FROM (SELECT *, regexp_extract_all(body, '(?s)<item>.*?</item>') AS list FROM web_fetches
          WHERE kind = 'news_feed' AND http_status = 200 AND regexp_matches(body, '</rss>\s*\z'))),
feed_items AS (
    SELECT fetch_id, fetched_at, item_no, $title AS title, $link AS link, $description AS description,
        timezone('UTC', try_strptime(replace($pubDate, 'GMT', '+0000'), '%a, %d %b %Y %H:%M:%S %z'))
            AS published_utc,
        strftime(published_utc + INTERVAL 1 HOUR, '%Y-%m-%d:%H-00') AS time_key
    FROM raw_items)""").substitute(
    {
        tag: _extract_child_text(tag)
        for tag in ("title", "link", "description", "pubDate")
    }
)
