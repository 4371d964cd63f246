"""Benchmark decontamination: detect benchmark items in documents, even with changed numbers, names or units."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    array_prepend,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from slabhouse.functions.values import let
from slabhouse.llm.rows import broadcast_if_small, exclude_ids
from slabhouse.operators.joins import skew_join
from slabhouse.operators.parsing import with_pushdown_barrier
from slabhouse.scratch import materialize, staged

# Units of measure. Each entry lists the canonical name followed by its other spellings.
UNITS = (
    "millimeter millimeters millimetre millimetres mm",
    "centimeter centimeters centimetre centimetres cm",
    "meter meters metre metres m",
    "kilometer kilometers kilometre kilometres km",
    "inch inches",
    "foot feet ft",
    "yard yards yd",
    "mile miles",
    "milligram milligrams mg",
    "gram grams g",
    "kilogram kilograms kg",
    "ton tons tonne tonnes",
    "ounce ounces oz",
    "pound pounds lb lbs £",
    "milliliter milliliters millilitre millilitres ml",
    "liter liters litre litres",
    "cup cups",
    "gallon gallons",
    "second seconds sec",
    "minute minutes min",
    "hour hours h hr hrs",
    "day days",
    "week weeks",
    "month months",
    "year years",
    "cent cents",
    "dollar dollars usd $",
    "euro euros eur €",
    "yen ¥",
    "percent %",
    "degree degrees °",
)
# Numbers that are usually spelled out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
""".split()
# Words that often start a sentence and are not treated as names when capitalised.
SENTENCE_OPENERS = """
    a after all an and as at before but by calculate compute determine each every find for from given he her his how
    i if in is it its let of on she so solve suppose that the their then there these they this to we what when where
    which while who why with you
""".split()

_NUMBER, _NAME, _UNIT = "#number", "#name", "#unit"
# Matches a word, a number, a unit symbol, or a single Chinese or Japanese character (written without spaces).
_TOKEN_PATTERN = r"[\p{L}\p{M}&&[^\u3040-\u9fff]]++|\p{N}++(?:[.,:/]\p{N}++)*+|[\p{Sc}%°\u3040-\u9fff]"
_UNIT_BY_SPELLING = {
    spelling: spellings.split()[0]
    for spellings in UNITS
    for spelling in spellings.split()
}


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for matching a document to a benchmark item.

    Texts are compared in sliding windows of `window` tokens. A shorter item is a single window. To avoid matching
    generic text, the matching windows of an alignment must together contain at least `distinct_words` distinct
    non-placeholder words. Matching windows must cover at least `tokens` of an item's tokens, or the fraction
    `share` of them, whichever is smaller.
    """

    window: int = 8
    distinct_words: int = 4
    tokens: int = 13
    share: float = 0.7


def _is_placeholder(token: Column) -> Column:
    return token.startswith("#")


def _canonicalise_token(token: Column, word: Column) -> Column:
    is_name = (
        (token != word)
        & ~word.isin(SENTENCE_OPENERS)
        & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
    )
    return (
        when((word < ":") & (word >= "0"), _NUMBER)
        .when(
            word.isin(*_UNIT_BY_SPELLING, *NUMBER_WORDS),
            when(word.isin(NUMBER_WORDS), _NUMBER).otherwise(_UNIT),
        )
        .when(is_name, _NAME)
        .otherwise(word)
    )


def _canonicalise_texts(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Tokenise each text into lowercase `words` and a parallel `template` array with typed placeholders."""
    tokens = df.select(
        *keep_cols, regexp_extract_all("text", lit(_TOKEN_PATTERN), 0).alias("tokens")
    )
    words = tokens.withColumn("words", transform("tokens", lambda token: lower(token)))
    return words.select(
        *keep_cols,
        "words",
        zip_with("tokens", "words", _canonicalise_token).alias("template"),
    )


def _window_hash(max_width: int) -> Column:
    start, width = col("place"), col("width")
    return xxhash64(
        *(
            when(width > offset, get("reading", start + offset))
            for offset in range(max_width)
        )
    )


def _hash_windows(texts: DataFrame, widths: Column, max_width: int) -> DataFrame:
    """Compute the `hash` of the window at each position (`place`), for both the words and the template.

    Uses outer generators, as Spark would otherwise tokenise each text again to filter out empty arrays.
    """
    return (
        texts.withColumn("reading", explode_outer(array("words", "template")))
        .withColumn("width", explode_outer(widths))
        .select("*", posexplode_outer("reading").alias("place", "token"))
        .withColumn("hash", _window_hash(max_width))
    )


def _count_distinct_words(tokens: Column) -> Column:
    return size(array_except(tokens, lit([_NUMBER, _NAME, _UNIT])))


def _items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate benchmark items by content. Ids may repeat, so the content hash `wording` is the key."""
    items = (
        _canonicalise_texts(benchmark, "item_id")
        .groupBy("words", "template")
        .agg(F.min("item_id").alias("item_id"))
    )
    return items.withColumns(
        {"item_tokens": size("words"), "wording": xxhash64("words", "template")}
    )


def _select_seed_windows(items: DataFrame, config: OverlapConfig) -> DataFrame:
    """Select each item's seed windows: those with enough distinct words, falling back to those with the most."""
    tokens = col("reading")
    width = least("item_tokens", lit(config.window))
    variants = items.withColumn("width", width).withColumn(
        "reading", explode(array("words", "template"))
    )
    starts = sequence(lit(1), col("item_tokens") - width + 1)
    counts = transform(
        starts, lambda start: _count_distinct_words(F.slice(tokens, start, width))
    )
    variants = with_pushdown_barrier(
        variants.filter(_count_distinct_words(tokens) >= config.distinct_words),
        counts=counts,
    )
    return (
        variants.withColumn(
            "needed", least(array_max("counts"), lit(config.distinct_words))
        )
        .select("*", posexplode("counts").alias("place", "count"))
        .filter("count >= needed")
        .select(
            _window_hash(config.window).alias("hash"),
            "width",
            "wording",
            "item_tokens",
            "place",
        )
        .distinct()
    )


def _align_candidates(
    docs: DataFrame, candidates: DataFrame, items: DataFrame
) -> DataFrame:
    """Pair each candidate item with the document's null-padded `found_words` and `found_template` at its offset."""
    join_keys = ["doc_id", "text_id"]
    offset = col("shift")
    candidates_by_text = candidates.groupBy(*join_keys).agg(
        collect_list(struct("wording", "item_tokens", "shift")).alias("shifts")
    )
    candidate_docs = docs.join(
        broadcast_if_small(candidates.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    ).join(candidates_by_text, join_keys)
    left_padding = greatest(-offset, lit(0))

    def align_tokens(token_col: str) -> Column:
        doc_tokens = F.slice(
            token_col, offset + left_padding + 1, col("item_tokens") - left_padding
        )
        return concat(
            array_repeat(lit(None).cast("string"), left_padding), doc_tokens
        ).alias(f"found_{token_col}")

    exploded = _canonicalise_texts(candidate_docs, "doc_id", "shifts").select(
        "*", inline("shifts")
    )
    return skew_join(
        exploded.select(
            "doc_id", "wording", align_tokens("words"), align_tokens("template")
        ),
        items,
        ["wording"],
    )


def _matching_positions(token_col: str, config: OverlapConfig) -> Column:
    """Return the item positions covered by matching windows, or an empty array if they have too few distinct words."""
    length = col("item_tokens")
    width = least("item_tokens", lit(config.window))
    match_mask = zip_with(
        token_col,
        f"found_{token_col}",
        lambda expected, found: expected.eqNullSafe(found),
    )
    mismatch_positions = array_compact(
        transform(match_mask, lambda is_equal, pos: when(~is_equal, pos))
    )

    def get_run_positions(prev_mismatch: Column, next_mismatch: Column) -> Column:
        return when(
            next_mismatch - prev_mismatch > width,
            sequence(prev_mismatch + 1, next_mismatch - 1),
        )

    def get_covered_positions(mismatches: Column) -> Column:
        return flatten(
            array_compact(
                zip_with(
                    array_prepend(mismatches, -1),
                    array_append(mismatches, length),
                    get_run_positions,
                )
            )
        )

    def keep_if_distinctive(positions: Column) -> Column:
        distinct_count = _count_distinct_words(
            transform(positions, lambda pos: get(token_col, pos))
        )
        return when(distinct_count >= config.distinct_words, positions).otherwise(
            array()
        )

    return let(let(mismatch_positions, get_covered_positions), keep_if_distinctive)


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _is_consistent_substitution(slots: Column) -> Column:
    """Check that each item value maps to a single document value, and that names and units map one-to-one."""
    unit_map = map_from_arrays(
        lit(list(_UNIT_BY_SPELLING)), lit(list(_UNIT_BY_SPELLING.values()))
    )

    def count_distinct(slot_array: Column, *fields: str) -> Column:
        def canonicalise_values(slot: Column) -> Column:
            return array(
                *(
                    coalesce(try_element_at(unit_map, slot[field]), slot[field])
                    for field in fields
                )
            )

        return size(array_distinct(transform(slot_array, canonicalise_values)))

    non_numeric_slots = F.filter(slots, lambda slot: slot["kind"] != _NUMBER)
    preserves_equality = count_distinct(slots, "expected", "found") == count_distinct(
        slots, "expected"
    )
    return preserves_equality & (
        count_distinct(non_numeric_slots, "expected", "found")
        == count_distinct(non_numeric_slots, "found")
    )


def _matches(aligned: DataFrame, config: OverlapConfig) -> DataFrame:
    """Check slot consistency for each alignment, aggregate by document and item, and filter by token coverage."""

    def build_slot(pos: Column) -> Column:
        source_cols = {"kind": "template", "expected": "words", "found": "found_words"}
        return struct(
            *(
                get(token_col, pos).alias(field)
                for field, token_col in source_cols.items()
            )
        )

    slots = transform(
        F.filter("matching", lambda pos: _is_placeholder(get("template", pos))),
        build_slot,
    )
    alignments = with_pushdown_barrier(
        aligned,
        by_template=_matching_positions("template", config),
        verbatim=_matching_positions("words", config),
    )
    alignments = with_pushdown_barrier(
        alignments, matching=array_union("by_template", "verbatim")
    )
    accepted_positions = when(
        _is_consistent_substitution(slots), col("matching")
    ).otherwise(col("verbatim"))
    return (
        alignments.groupBy("doc_id", "item_id", "item_tokens")
        .agg(
            size(_collect_array_union(accepted_positions)).alias("matched_tokens"),
            size(_collect_array_union(col("verbatim"))).alias("verbatim_tokens"),
        )
        .filter(
            col("matched_tokens")
            >= least(lit(config.tokens), config.share * col("item_tokens"))
        )
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, `item_id`, `item_tokens`, `matched_tokens` and `verbatim_tokens` per document-item match.

    Numbers, capitalised names and units are replaced with typed placeholders, and candidates are found by joining
    on the hashes of these templates' distinctive windows. For each hit, the whole item is compared with the document
    at that offset. Template matches count only if their slots are substituted consistently: if the item names the
    same person twice, so must the document. Verbatim matches count regardless of slots, case and punctuation.

    Only documents with a hit are shuffled, provided their ids and the seed hashes are small enough to broadcast.

    Null and empty texts never match, on either side. Duplicate items are reported under their smallest id.
    Documents with a null id are skipped, and rows that share an id are evaluated together. Other columns are ignored.
    """
    docs = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", xxhash64("text").alias("text_id"), "text"
    )
    with staged(_items(benchmark)) as items, staged(
        _select_seed_windows(items, config)
    ) as seeds:
        widths = seeds.agg(collect_set("width")).first()[0] or [config.window]
        hits = (
            _hash_windows(
                _canonicalise_texts(docs, "doc_id", "text_id"),
                lit(sorted(widths)),
                config.window,
            )
            .join(
                broadcast_if_small(seeds.select("hash").distinct()), "hash", "left_semi"
            )
            .select("hash", "doc_id", "text_id", col("place").alias("position"))
        )
        offset = (col("position") - col("place")).alias("shift")
        candidates = skew_join(hits, seeds, ["hash"]).select(
            "doc_id", "text_id", "wording", "item_tokens", offset
        )
        with staged(candidates.distinct()) as candidates:
            return materialize(
                _matches(_align_candidates(docs, candidates, items), config)
            )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and the `find_benchmark_matches` match count (`n_items`) for each row.

    `item_id` and `matched_tokens` describe the longest match, with ties broken by the smallest id.
    `reparameterised` is true if part of it matches only as a template.
    """
    ranked_match = struct(
        (-col("matched_tokens")).alias("order"),
        "item_id",
        "matched_tokens",
        (col("verbatim_tokens") < col("matched_tokens")).alias("reparameterised"),
    )
    matches = find_benchmark_matches(docs, benchmark, config)
    match_summary = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.min(ranked_match).alias("longest")
    )
    flagged = docs.select("doc_id").join(match_summary, "doc_id", "left")
    flagged = flagged.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "longest.*",
    )
    return flagged.drop("order").fillna(
        {"n_items": 0, "matched_tokens": 0, "reparameterised": False}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents matched by `find_benchmark_matches`, preserving all columns."""
    return exclude_ids(docs, find_benchmark_matches(docs, benchmark, config))
