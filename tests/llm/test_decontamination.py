"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import re

from pyspark.sql.functions import lit

from slabhouse.llm import queries
from slabhouse.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.support import documents, generate_text, read_table_rows
from tests.support import create_df, collect_sorted_rows

WORD_PROBLEM_TEMPLATE = (
    "{} walks {} {} to visit {} and then walks {} {} back home. "
    "How far has {} walked if {} also joins for the last {} {}?"
)
BENCHMARK_ITEMS = {
    1: WORD_PROBLEM_TEMPLATE.format(
        "Tom", 5, "km", "Anna", 5, "km", "Tom", "Anna", 2, "km"
    ),
    2: "Which river flows through old Prague?",
    3: "What is 12 + 34?",
    4: "Yes or no?",
    5: None,
    6: "",
}
UNCONTAMINATED = (None, False)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_df(
        spark,
        "item_id long, text string",
        items.items() if isinstance(items, dict) else items,
    )


def test_flags_reparameterised_items_only_when_substitutions_are_consistent(spark):
    cases = {
        BENCHMARK_ITEMS[1]: (1, False),
        BENCHMARK_ITEMS[1].upper().replace(" ", " -\n"): (1, False),
        BENCHMARK_ITEMS[1].lower(): (1, False),
        BENCHMARK_ITEMS[1].partition(" How")[0]: (1, False),
        BENCHMARK_ITEMS[1].replace("back home", "straight back home"): (1, False),
        WORD_PROBLEM_TEMPLATE.format(
            "Émile", 7.5, "miles", "Bo", 7.5, "miles", "Émile", "Bo", "one", "mile"
        ): (1, True),
        WORD_PROBLEM_TEMPLATE.format(
            "Tom", "1,200", "m", "Anna", "1,200", "m", "Tom", "Anna", "1,200", "m"
        ): (1, True),
        WORD_PROBLEM_TEMPLATE.format(
            "Max", 7, "km", "Bo", 7, "km", "Eva", "Bo", 1, "km"
        ): UNCONTAMINATED,
        WORD_PROBLEM_TEMPLATE.format(
            "Max", 7, "km", "Max", 7, "km", "Max", "Max", 1, "km"
        ): UNCONTAMINATED,
        WORD_PROBLEM_TEMPLATE.format(
            "Max", 7, "km", "Bo", 8, "km", "Max", "Bo", 1, "km"
        ): UNCONTAMINATED,
        WORD_PROBLEM_TEMPLATE.format(
            "Max", 7, "km", "Bo", 7, "hours", "Max", "Bo", 1, "km"
        ): UNCONTAMINATED,
        WORD_PROBLEM_TEMPLATE.format(
            3, "Max", "km", 4, "Max", "km", 3, 4, "Bo", "km"
        ): UNCONTAMINATED,
        " ".join(BENCHMARK_ITEMS[1].split()[:12]): UNCONTAMINATED,
        "Which river flows through old Vienna?": (2, True),
        "what is 12 + 34": (3, False),
        "What is 56 + 78?": UNCONTAMINATED,
        "Yes or no?": UNCONTAMINATED,
    }
    texts = [
        f"{generate_text(30, seed)} so {text} and {generate_text(30, -seed)}"
        for seed, text in enumerate(cases)
    ]
    flagged = flag_contaminated(documents(spark, texts), benchmark(spark))
    flags = collect_sorted_rows(flagged, "doc_id", "item_id", "reparameterised")
    assert dict(zip(cases, (row[1:] for row in flags), strict=True)) == cases


def test_short_items_with_many_slots_match_on_full_template(spark):
    apples_template = (
        "{} has {} apples, {} has {} apples and {} has {} apples. How many in all?"
    )
    fruit_template = (
        "{} has {} apples, {} has {} pears, {} has {} plums, {} has {} figs."
    )
    items = {
        1: apples_template.format("Tom", 5, "Anna", 3, "Bob", 7),
        2: fruit_template.format("Tom", 5, "Anna", 3, "Bob", 7, "Li", 1),
    }
    cases = {
        apples_template.format("Max", 6, "Eva", 2, "Joe", 9): (1, 17, True),
        f"{generate_text(30, 1)} {apples_template.format('Max', 6, 'Eva', 2, 'Joe', 9)} {generate_text(30, 2)}": (
            1,
            17,
            True,
        ),
        apples_template.format("", 6, "Eva", 2, "Joe", 9).removesuffix(" all?"): (
            1,
            15,
            True,
        ),
        apples_template.format("Max", 6, "Eva", 2, "Max", 9): (None, 0, False),
        fruit_template.format("Max", 6, "Eva", 2, "Joe", 9, "Bo", 4): (2, 16, True),
        "Max has 6 apples, Eva has 2 pears, Joe has 9 hats, Bo has 4 cats.": (
            None,
            0,
            False,
        ),
    }
    flagged = flag_contaminated(documents(spark, list(cases)), benchmark(spark, items))
    flags = collect_sorted_rows(
        flagged, "doc_id", "item_id", "matched_tokens", "reparameterised"
    )
    assert [row[1:] for row in flags] == list(cases.values())


def test_handles_long_texts_ties_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, f"{BENCHMARK_ITEMS[2]} {generate_text(150_000, 1)} {BENCHMARK_ITEMS[1]}"),
        (2, BENCHMARK_ITEMS[2]),
        (2, BENCHMARK_ITEMS[2]),
        (3, None),
        (4, ""),
    ]
    colliding_cols = dict.fromkeys(["item_id", "words", "hash", "unwanted"], lit("x"))
    docs = create_df(
        spark, "doc_id long, text string", [*rows, (None, BENCHMARK_ITEMS[1])]
    ).withColumns(colliding_cols)
    items = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS.items(),
            (7, BENCHMARK_ITEMS[2]),
            (8, BENCHMARK_ITEMS[2].lower()),
        ],
    ).withColumn("doc_id", lit(3))
    clean_flags = (False, 0, None, 0, False)
    assert collect_sorted_rows(flag_contaminated(docs, items)) == [
        (None, *clean_flags),
        (1, True, 3, 1, 28, False),
        *[(2, True, 2, 2, 6, False)] * 2,
        (3, *clean_flags),
        (4, *clean_flags),
    ]
    short_docs = docs.filter("doc_id IS DISTINCT FROM 1")
    assert collect_sorted_rows(
        drop_contaminated(short_docs, items)
    ) == collect_sorted_rows(short_docs.filter("doc_id IS DISTINCT FROM 2"))


def test_handles_empty_benchmark_or_corpus(spark):
    assert collect_sorted_rows(
        flag_contaminated(documents(spark, [BENCHMARK_ITEMS[1]]), benchmark(spark, {})),
        "contaminated",
    ) == [(False,)]
    assert (
        collect_sorted_rows(flag_contaminated(documents(spark, []), benchmark(spark)))
        == []
    )


def test_query_flags_documents_with_13_gram_overlap(spark, corpus_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item["text"])
            for item in read_table_rows(corpus_dir, "benchmark")
        )
    )
    expected = sorted(
        (doc["doc_id"], bool(extract_ngrams(doc["text"]) & benchmark_ngrams))
        for doc in read_table_rows(corpus_dir, "documents")
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, corpus_dir), "doc_id", "contaminated"
        )
        == expected
    )
