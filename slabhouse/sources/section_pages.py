"""Parse news site section pages, which list articles with a dateline before each summary."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, exists, substring_index, when

from slabhouse.functions.german import parse_dateline
from slabhouse.functions.text import trimmed
from slabhouse.operators.parsing import with_pushdown_barrier
from slabhouse.sources import responses
from slabhouse.sources.article_lists import LIST_CLASS, listed_articles


@cache
def _extract_articles_from_body() -> Column:
    return listed_articles(
        when(col("body").contains(LIST_CLASS), col("body")).otherwise("")
    )


def parse_pages(fetches_df: DataFrame) -> DataFrame:
    """Return one row per section fetch, with its `outcome` and `items`.

    An item with no heading, link or summary indicates that the site's layout has changed,
    so the whole page is marked 'broken' rather than partially loaded.
    """
    pages_df = with_pushdown_barrier(
        responses.filter_fetches_by_kind(fetches_df, "news_section"),
        items=_extract_articles_from_body(),
    )
    outcome = responses.outcome(
        broken=exists(
            "items", lambda item: item["link"].isNull() | item["summary"].isNull()
        ),
        empty=array_size("items") == 0,
    )
    return pages_df.select(*responses.FETCH_ORDER, outcome, "items")


def items(pages_df: DataFrame) -> DataFrame:
    """Explode accepted pages into one row per item. `published_on` is null if `date_text` cannot be parsed."""
    items_df = responses.explode_accepted_fetches(pages_df, "items", "item_no")
    items_df = items_df.withColumn(
        "date_text", trimmed(substring_index("summary", "|", 1))
    )
    return with_pushdown_barrier(
        items_df, published_on=parse_dateline(col("date_text"))
    )
