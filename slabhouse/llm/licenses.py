"""License detection using the Dice coefficient between the word bigrams of passages and license templates."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from slabhouse.functions.values import let
from slabhouse.llm.rows import broadcast_if_small
from slabhouse.operators.joins import skew_join
from slabhouse.operators.parsing import with_pushdown_barrier
from slabhouse.scratch import materialize, staged

# Words too common in English to indicate license text.
STOP_WORDS = """
    a all an and any are as at available be by can file for from in is it not of on or project that the this to under
    with work you
""".split()

_WORD_PATTERN = r"[\p{L}\p{N}]++"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK_PATTERN = r"[.!?]\s++"
# Maximum number of anchor bigrams to inline in the query plan. Larger sets use a join, with the same results.
_MAX_CUES = 100_000
# doc_id may not be unique, so bigram positions are keyed by both the document ID and the text hash.
_TEXT_KEY = ["doc_id", "text_id"]


def _tokenise(text: Column) -> Column:
    """Split text into lowercase words, dropping punctuation and whitespace and normalizing "licence" to "license"."""
    normalized = replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(_WORD_PATTERN), 0)


def _all_bigrams(words: Column) -> Column:
    count = greatest(F.size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda a, b: concat_ws(" ", a, b),
    )


def _distinct_bigrams(words: Column) -> Column:
    return array_distinct(_all_bigrams(words))


def _meets_dice_threshold(
    shared_count: Column, total_size: Column, threshold: Fraction
) -> Column:
    return 2 * threshold.denominator * shared_count.cast(
        "long"
    ) >= threshold.numerator * total_size.cast("long")


def _min_match_size(size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap, and so the minimum size of a match, at Dice threshold t: ceil(size * t / (2 - t))."""
    min_ratio = threshold / (2 - threshold)
    return ceil(size.cast("long") * min_ratio.numerator / min_ratio.denominator)


def _select_anchor_bigrams(templates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return anchor bigrams, in column `bigram`, such that every matching passage contains at least one.

    This is prefix filtering: if a match can miss at most k of a template's bigrams, it must contain one of any k + 1.
    Bigrams with the most characters outside stop words are preferred, as a proxy for rarity.
    """

    def score_bigram(bigram: Column) -> Column:
        content_words = array_except(split(bigram, " "), lit(STOP_WORDS))
        return struct(F.length(array_join(content_words, "")), bigram.alias("bigram"))

    num_anchors = F.size("bigrams") - _min_match_size(F.size("bigrams"), threshold) + 1
    anchors = F.slice(
        sort_array(transform("bigrams", score_bigram), asc=False),
        1,
        num_anchors.cast("int"),
    )
    return templates.select(explode(anchors["bigram"]).alias("bigram")).distinct()


def _build_anchor_predicate(anchors: list[str]) -> Callable[[Column], Column]:
    """Build a cheap predicate that checks a word array for an anchor bigram. It never rejects a matching passage."""
    first_words = sorted({anchor.split()[0] for anchor in anchors})

    def has_anchor(words: Column) -> Column:
        def starts_anchor(word: Column, pos: Column) -> Column:
            return word.isin(first_words) & concat(
                word, lit(" "), get(words, pos + 1)
            ).isin(anchors)

        return array_size(F.filter(words, starts_anchor)) > 0

    return has_anchor


def _prefilter_by_predicate(
    texts: DataFrame, has_anchor: Callable[[Column], Column]
) -> DataFrame:
    """Keep texts that contain an anchor bigram, and add a `cued` array flagging the paragraphs that contain one."""
    anchor_flags = transform(
        transform(split("text", _PARAGRAPH_BREAK_PATTERN), _tokenise), has_anchor
    )
    return texts.filter(let(_tokenise(col("text")), has_anchor)).withColumn(
        "cued", anchor_flags
    )


def _prefilter_by_join(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Apply the same filter as `_prefilter_by_predicate` using a join, which scales to any number of anchors.

    Part 0 is the full text, because an anchor may span two paragraphs.
    """
    paragraphs = split("text", _PARAGRAPH_BREAK_PATTERN)
    parts = texts.select(
        *_TEXT_KEY, posexplode(concat(array("text"), paragraphs)).alias("part", "text")
    )
    bigrams = parts.select(
        *_TEXT_KEY,
        "part",
        explode_outer(let(_tokenise(col("text")), _distinct_bigrams)).alias("bigram"),
    )
    hits = bigrams.join(broadcast_if_small(anchors), "bigram", "left_semi")
    df = texts.join(
        hits.groupBy(*_TEXT_KEY).agg(collect_set("part").alias("parts")), _TEXT_KEY
    )
    anchor_flags = transform(
        paragraphs, lambda _, pos: array_contains("parts", pos + 1)
    )
    return df.withColumn("cued", anchor_flags).drop("parts")


def _candidate_paragraph_runs(paragraphs: Column, anchor_flags: Column) -> Column:
    """Return candidate passages for multi-paragraph licenses.

    These are the runs of consecutive flagged paragraphs, plus the range from the first flagged paragraph to the last.
    """
    flagged = zip_with(
        paragraphs,
        anchor_flags,
        lambda paragraph, has_anchor: when(has_anchor, paragraph),
    )
    runs = split(array_join(flagged, " ", null_replacement="\n\n"), "\n\n")
    first = greatest(array_position(anchor_flags, True), lit(1))
    last = F.size(anchor_flags) + 1 - array_position(reverse(anchor_flags), True)
    return array_append(
        runs, array_join(F.slice(paragraphs, first, last - first + 1), " ")
    )


def _extract_candidate_passages(
    texts: DataFrame, has_anchor: Callable[[Column], Column]
) -> DataFrame:
    """Return the `bigrams` of each full text, paragraph run, paragraph, line and sentence that passes `has_anchor`."""
    text = col("text")
    paragraphs = col("paragraphs")
    df = texts.select(
        "doc_id",
        text,
        "cued",
        split(text, _PARAGRAPH_BREAK_PATTERN).alias("paragraphs"),
    )
    segments = (
        split(text, pattern)
        for pattern in (
            r"\n",
            _SENTENCE_BREAK_PATTERN,
            rf"\n|{_SENTENCE_BREAK_PATTERN}",
        )
    )
    passages = concat(
        array(text),
        _candidate_paragraph_runs(paragraphs, col("cued")),
        paragraphs,
        *segments,
    )
    df = df.select("doc_id", explode(array_distinct(passages)).alias("text"))
    df = with_pushdown_barrier(df, words=_tokenise(text)).filter(
        has_anchor(col("words"))
    )
    df = with_pushdown_barrier(
        df.select("doc_id", "words"), bigrams=_distinct_bigrams(col("words"))
    )
    return df.select("doc_id", "bigrams", F.size("bigrams").alias("size"))


def _find_candidate_spans(
    texts: DataFrame, index: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find the `spans` of each text's bigrams (`pairs`) that overlap a template enough and are at most `reach` long.

    Adding a template bigram never lowers the Dice score, so the best spans start and end at the boundaries of runs
    of matching bigrams.
    """
    positions = texts.select(
        *_TEXT_KEY, posexplode_outer("pairs").alias("place", "bigram")
    )
    hits = sort_array(collect_list(struct("place", "number"))).alias("hits")
    df = (
        skew_join(positions, index, ["bigram"])
        .groupBy(*_TEXT_KEY, "template", "template_size", "reach")
        .agg(hits)
    )
    min_overlap = _min_match_size(col("template_size"), threshold).cast("int")
    max_length = col("reach")
    df = df.filter(F.size("hits") >= min_overlap).select(
        *_TEXT_KEY, "template_size", max_length, "hits.place", "hits.number"
    )

    def distance(left: Column, right: Column) -> Column:
        return get("place", right) - get("place", left)

    def is_span_start(start: Column) -> Column:
        return ~distance(start - 1, start).eqNullSafe(1) & (
            distance(start, start + min_overlap - 1) < max_length
        )

    def build_spans_from(start: Column) -> Column:
        def build_span(end: Column) -> Column:
            shared_count = F.size(
                array_distinct(F.slice("number", start + 1, end - start + 1))
            )
            first = get("place", start)
            length = distance(start, end) + 1
            return struct(
                first.alias("first"),
                length.alias("length"),
                shared_count.alias("shared"),
                "template_size",
            )

        ends = sequence(
            start + min_overlap - 1,
            least(start + max_length, F.size("place")).cast("int") - 1,
        )
        ends = F.filter(
            ends,
            lambda end: ~distance(end, end + 1).eqNullSafe(1)
            & (distance(start, end) < max_length),
        )
        return F.filter(
            transform(ends, build_span), lambda span: span["shared"] >= min_overlap
        )

    spans = flatten(
        transform(
            F.filter(sequence(lit(0), F.size("place") - 1), is_span_start),
            build_spans_from,
        )
    )
    df = df.select(*_TEXT_KEY, explode(spans).alias("span"))
    return df.groupBy(*_TEXT_KEY).agg(collect_set("span").alias("spans"))


def _find_candidate_windows(
    texts: DataFrame, index: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the `bigrams` of word windows that are similar to a template, regardless of line and sentence breaks.

    The `window` struct holds the `text_id`, start position (`first`), `length` and a `closed` flag, which is true
    if the window ends at a line or sentence boundary.
    """
    text_bigrams = let(_tokenise(col("text")), _all_bigrams)
    spans = _find_candidate_spans(
        texts.withColumn("pairs", text_bigrams), index, threshold
    )
    df = texts.select(*_TEXT_KEY, "text").join(spans, _TEXT_KEY)
    df = with_pushdown_barrier(
        df, pairs=text_bigrams, gaps=split(lower("text"), _WORD_PATTERN)
    )
    df = df.select(*_TEXT_KEY, "pairs", "gaps", inline("spans"))
    end = col("first") + col("length")
    ends_at_boundary = (end == F.size("pairs")) | get("gaps", end + 1).rlike(
        rf"\n|{_SENTENCE_BREAK_PATTERN}"
    )
    window = struct(
        "text_id", "first", "length", ends_at_boundary.alias("closed")
    ).alias("window")
    bigrams = array_distinct(F.slice("pairs", col("first") + 1, col("length"))).alias(
        "bigrams"
    )
    df = df.select("doc_id", window, bigrams, "shared", "template_size").withColumn(
        "size", F.size("bigrams")
    )
    df = df.filter(
        _meets_dice_threshold(
            col("shared"), col("size") + col("template_size"), threshold
        )
    )
    return df.select("doc_id", "bigrams", "size", "window")


def _select_best_windows(matches: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep unambiguous window matches, dropping any that a better match overlaps by more than half.

    Notices for different licenses can start with the same boilerplate, so a window missing its template's last bigram
    must have a single best license. If it also ends mid-sentence, the missing words count as mismatches.
    """
    matches_at_full_size = _meets_dice_threshold(
        col("shared"), 2 * col("template_size"), threshold
    )
    is_unambiguous = col("has_ending") | (
        ~col("tied") & (col("window.closed") | matches_at_full_size)
    )
    rank = struct(-col("dice"), -col("shared"), "license").alias("rank")
    match = struct(rank, "window.first", "window.length", "license", "shared", "dice")
    df = matches.filter(is_unambiguous).groupBy("doc_id", "window.text_id")
    df = df.agg(sort_array(collect_list(match)).alias("matches"))

    def suppresses(other: Column, current: Column) -> Column:
        end = least(
            current["first"] + current["length"], other["first"] + other["length"]
        )
        return (
            2 * (end - greatest(current["first"], other["first"])) > current["length"]
        ) & (other["rank"] < current["rank"])

    best_matches = F.filter(
        "matches",
        lambda current: ~exists("matches", lambda other: suppresses(other, current)),
    )
    return df.select("doc_id", inline(best_matches))


def find_license_matches(
    docs: DataFrame, templates: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Return one row per document and detected license.

    The columns are `doc_id`, `license`, and the `dice` score and `shared` bigram count of the longest match.
    `templates` has `license` and `text` columns and may contain several variants of each license.

    Each document is compared as a whole and by paragraph runs containing license wording, paragraphs, lines,
    sentences and sliding word windows of up to (2 - threshold) / threshold times the template length. This finds
    notices and full licenses embedded in long texts, regardless of layout. Each passage is assigned its most similar
    template if their Dice coefficient is at least `threshold`. Ties are broken by longest match, then license name.
    Among overlapping windows the best is kept, and windows that end before identifying a license are dropped.
    Templates too small or too large to reach the threshold are pruned before shared bigrams are counted.

    Texts and templates that are null or have fewer than two words never match. Rows with a null `doc_id` or `license`
    are dropped. Matches from rows with the same `doc_id` are aggregated. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    exact_threshold = Fraction(str(threshold))
    tokenized = templates.filter("license IS NOT NULL").select(
        "license", _tokenise(col("text")).alias("words")
    )
    templates = tokenized.filter(F.size("words") > 1).select(
        "license", _all_bigrams(col("words")).alias("pairs")
    )
    max_ratio = (2 - exact_threshold) / exact_threshold
    max_length = floor(
        F.max(F.size("pairs")).cast("long")
        * max_ratio.numerator
        / max_ratio.denominator
    )
    templates = templates.groupBy(array_distinct("pairs").alias("bigrams"))
    templates = materialize(
        templates.agg(F.min("license").alias("license"), max_length.alias("reach"))
    )
    min_template_size, max_template_size = templates.agg(
        F.min(F.size("bigrams")), F.max(F.size("bigrams"))
    ).first()

    size = col("size")
    template_size = col("template_size")
    shared_count = col("shared")

    def passes_size_filter(low: Column, high: Column) -> Column:
        return (size >= _min_match_size(low, exact_threshold)) & (
            high >= _min_match_size(size, exact_threshold)
        )

    index = templates.withColumns(
        {"template": xxhash64("bigrams"), "template_size": F.size("bigrams")}
    )
    index = broadcast_if_small(
        index.select("*", posexplode("bigrams").alias("number", "bigram")).drop(
            "bigrams"
        )
    )
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", xxhash64("text").alias("text_id"), "text"
    )
    anchors = _select_anchor_bigrams(templates, exact_threshold)
    if (
        len(collected_anchors := [anchor for (anchor,) in anchors.take(_MAX_CUES + 1)])
        <= _MAX_CUES
    ):
        has_anchor = _build_anchor_predicate(collected_anchors)
        texts = _prefilter_by_predicate(texts, has_anchor)
    else:
        texts = _prefilter_by_join(texts, anchors)
        has_anchor = lambda words: lit(True)
    with staged(texts) as texts:
        passages = _extract_candidate_passages(texts, has_anchor).unionByName(
            _find_candidate_windows(texts, index, exact_threshold),
            allowMissingColumns=True,
        )
        passages = passages.filter(
            passes_size_filter(lit(min_template_size), lit(max_template_size))
        ).distinct()
        probes = passages.withColumn("passage", xxhash64("bigrams")).withColumn(
            "bigram", explode("bigrams")
        )
        scored = (
            skew_join(probes.drop("bigrams"), index, ["bigram"])
            .filter(passes_size_filter(template_size, template_size))
            .groupBy(
                "doc_id",
                "passage",
                "window",
                "size",
                "license",
                "template",
                "template_size",
            )
            .agg(
                F.count("*").alias("shared"),
                (F.max("number") == template_size - 1).alias("has_ending"),
            )
            .filter(
                _meets_dice_threshold(
                    shared_count, size + template_size, exact_threshold
                )
            )
            .withColumn("dice", 2 * shared_count / (size + template_size))
        )
        match = struct("license", "shared", "dice", "template_size", "has_ending")
        best_match = min_by(
            match, struct(-col("dice"), -shared_count, "license", ~col("has_ending"))
        ).alias("closest")
        last_tied_license = max_by(
            "license", struct("dice", "shared", "license")
        ).alias("rival")
        matches = scored.groupBy("doc_id", "passage", "window").agg(
            best_match, last_tied_license
        )
        is_tied = (col("rival") != col("closest.license")).alias("tied")
        matches = materialize(matches.select("doc_id", "window", "closest.*", is_tied))
    columns = ["doc_id", "license", "shared", "dice"]
    window_matches = _select_best_windows(
        matches.filter("window IS NOT NULL"), exact_threshold
    ).select(columns)
    all_matches = matches.filter("window IS NULL").select(columns).union(window_matches)
    longest_matches = all_matches.groupBy("doc_id", "license").agg(
        F.max(struct("shared", "dice")).alias("longest")
    )
    return longest_matches.select("doc_id", "license", "longest.dice", "longest.shared")


def scan_licenses(
    docs: DataFrame, templates: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Summarize the detected licenses for each input row.

    Returns `doc_id`, the `license` and `dice` of the longest match (null if none), and a sorted `licenses` array.
    """
    longest_match = min_by(
        struct("license", "dice"), struct(-col("shared"), -col("dice"), "license")
    )
    matches = find_license_matches(docs, templates, threshold)
    summary = matches.groupBy("doc_id").agg(
        longest_match.alias("longest"), collect_set("license").alias("licenses")
    )
    licenses = coalesce(sort_array("licenses"), array()).alias("licenses")
    return (
        docs.select("doc_id")
        .join(summary, "doc_id", "left")
        .select("doc_id", "longest.*", licenses)
    )
