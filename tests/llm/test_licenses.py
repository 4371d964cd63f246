"""Tests for license detection. All documents are synthetic."""

import random
import textwrap
from fractions import Fraction
from itertools import combinations

from pyspark.sql.functions import lit

from slabhouse.llm import queries
from slabhouse.llm.license_templates import (
    build_common_templates,
    get_common_license_texts,
    read_templates,
)
from slabhouse.llm.licenses import find_license_matches, scan_licenses
from tests.llm.support import (
    documents,
    replace_words,
    get_executed_plan,
    generate_text,
    read_table_rows,
)
from tests.support import create_df, collect_sorted_rows

TEMPLATES_SCHEMA = "license string, text string"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def test_identifies_notices_headers_and_full_license_texts(spark):
    longest_texts = dict(
        sorted(get_common_license_texts(), key=lambda template: len(template[1]))
    )
    gpl_header = "".join(
        f"# {line}\n" for line in longest_texts["GPL-2.0"].splitlines()
    )
    cases = {
        f"{generate_text(50_000, 1)} RELEASED under the MIT licence! {generate_text(40, 2)}": (
            "MIT",
            ["MIT"],
        ),
        f"{generate_text(40, 3)[:-1]}\nLicensed under CC BY-NC-SA 4.0": (
            "CC-BY-NC-SA-4.0",
            ["CC-BY-NC-SA-4.0"],
        ),
        f"# {generate_text(40, 4)}\n#\n{gpl_header}\n{generate_text(90, 5)}": (
            "GPL-2.0",
            ["GPL-2.0"],
        ),
        f"(c) Ann. All rights reserved.\n{longest_texts['BSD-3-Clause']}": (
            "BSD-3-Clause",
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        ),
        longest_texts["BSD-2-Clause"].replace("COPYRIGHT HOLDER", "AUTHOR"): (
            "BSD-2-Clause",
            ["BSD-2-Clause"],
        ),
        "The pub is licensed under the old law, and all its rights are reserved for MIT staff.": (
            None,
            [],
        ),
    }
    result_df = scan_licenses(
        documents(spark, list(cases)), build_common_templates(spark)
    )
    assert "Python" not in get_executed_plan(result_df)
    assert [
        row[1:]
        for row in collect_sorted_rows(result_df, "doc_id", "license", "licenses")
    ] == list(cases.values())


def test_detects_multi_paragraph_license_in_longer_document(spark):
    longest_texts = dict(
        sorted(get_common_license_texts(), key=lambda template: len(template[1]))
    )
    bsd2, bsd3 = (
        longest_texts[f"BSD-{clauses}-Clause"].replace(". ", ".|").split("|")
        for clauses in (2, 3)
    )
    cases = [
        ([*bsd3, generate_text(400, 1)], ["BSD-3-Clause"]),
        (
            [
                generate_text(400, 2),
                "\n\nSection\n\n".join(bsd2),
                generate_text(400, 3),
            ],
            ["BSD-2-Clause"],
        ),
        (
            [
                " ".join(bsd2[:-1]),
                bsd2[-1],
                generate_text(400, 4),
                "Released under the MIT License",
            ],
            ["BSD-2-Clause", "MIT"],
        ),
        ([bsd2[0], generate_text(400, 5), bsd2[1]], []),
    ]
    docs = documents(spark, ["\n *\n".join(paragraphs) for paragraphs, _ in cases])
    actual = collect_sorted_rows(
        scan_licenses(docs, build_common_templates(spark)), "doc_id", "licenses"
    )
    assert [licenses for _, licenses in actual] == [licenses for _, licenses in cases]


def test_detects_licenses_and_notices_without_paragraph_breaks(spark):
    longest_texts = dict(
        sorted(get_common_license_texts(), key=lambda template: len(template[1]))
    )
    bsd2, bsd3 = (
        " ".join(longest_texts[f"BSD-{clauses}-Clause"].split()) for clauses in (2, 3)
    )
    cases = {
        textwrap.fill(bsd3, 72): ["BSD-3-Clause"],
        bsd3.replace(". ", ".\n"): ["BSD-3-Clause"],
        replace_words(bsd3, [0, 40, 120, len(bsd3.split()) - 1], "other"): [
            "BSD-3-Clause"
        ],
        f"{bsd2} {generate_text(200, 3)} it is released under the MIT License since May": [
            "BSD-2-Clause",
            "MIT",
        ],
        longest_texts["GPL-3.0"]: ["GPL-3.0"],
        "the photos are licensed under CC BY-NC-SA 4.0 with all rights reserved": [
            "CC-BY-NC-SA-4.0",
            ALL_RIGHTS_RESERVED,
        ],
        "this project is licensed under the old law": [],
        "it is licensed under the Apache License, Version 1.1": [],
    }
    docs = documents(
        spark,
        [
            f"{generate_text(400, 1)[:-1]} {text} {generate_text(400, 2)}"
            for text in cases
        ],
    )
    actual = collect_sorted_rows(
        scan_licenses(docs, build_common_templates(spark)), "doc_id", "licenses", "dice"
    )
    assert [licenses for _, licenses, _ in actual] == list(cases.values())
    assert [dice for _, _, dice in actual[:2]] == [1.0, 1.0]


def test_cue_limit_does_not_affect_matches(spark, monkeypatch):
    grant = "anyone may copy change share or sell these pages"
    terms = "provided every copy names its first author clearly"
    # The repeated filler puts the two halves too far apart for a window, so only the paragraph span matches.
    paragraphs = [
        generate_text(100, 1),
        grant,
        *[f"{grant[:15]} {grant[:15]}"] * 12,
        terms,
        generate_text(100, 2),
    ]
    docs = documents(
        spark,
        [
            "\n\n".join(paragraphs),
            "\n\n".join(f"{grant} {terms}".split()),
            generate_text(50, 3),
            None,
        ],
    )
    templates = create_df(
        spark,
        TEMPLATES_SCHEMA,
        [("Own", f"{grant} {terms}"), ("Other", "anyone may do it as is")],
    )
    baseline = collect_sorted_rows(find_license_matches(docs, templates))
    assert [row[:2] for row in baseline] == [(0, "Own"), (1, "Own")]
    monkeypatch.setattr("slabhouse.llm.licenses._MAX_CUES", 1)
    assert collect_sorted_rows(find_license_matches(docs, templates)) == baseline


def match_windows_brute_force(text, templates, threshold):
    """Check every window of a single-line text and return (license, shared bigram count, Dice score) per match."""

    def get_bigrams(content):
        return list(zip(content.split(), content.split()[1:]))

    text_bigrams, matches = get_bigrams(text), []
    template_bigrams = [
        (name, list(dict.fromkeys(get_bigrams(template))), len(get_bigrams(template)))
        for name, template in templates
    ]
    for start, end in combinations(range(len(text_bigrams) + 1), 2):
        window, scores, is_candidate = set(text_bigrams[start:end]), [], False
        for name, bigrams, length in template_bigrams:
            overlap = len(window.intersection(bigrams))
            if (dice := Fraction(2 * overlap, len(window) + len(bigrams))) >= threshold:
                scores.append(
                    (-dice, -overlap, name, bigrams[-1] not in window, len(bigrams))
                )
                boundary_hits = [
                    0 <= pos < len(text_bigrams) and text_bigrams[pos] in bigrams
                    for pos in (start - 1, start, end - 1, end)
                ]
                is_candidate |= (
                    boundary_hits == [False, True, True, False]
                    and end - start <= length * (2 - threshold) / threshold
                )
        if is_candidate:
            *rank, lacks_last_bigram, size = min(scores)
            is_tied = (
                len({score[2] for score in scores if list(score[:2]) == rank[:2]}) > 1
            )
            if not lacks_last_bigram or (
                not is_tied
                and (end == len(text_bigrams) or -rank[1] >= threshold * size)
            ):
                matches.append((rank, set(range(start, end))))
    return [
        (rank[2], -rank[1], -rank[0])
        for rank, positions in matches
        if not any(
            other_rank < rank and 2 * len(positions & other_positions) > len(positions)
            for other_rank, other_positions in matches
        )
    ]


def test_pruning_preserves_all_matches(spark):
    rng = random.Random(0)
    vocabulary = "of the a grant use copy notice warranty".split()
    templates = [
        (f"L{n:02}", " ".join(rng.choices(vocabulary, k=rng.randint(2, 30))))
        for n in range(25)
    ]
    texts = []
    for words in (text.split() for _, text in templates * 8):
        mutated_words = words[rng.randint(0, len(words) // 2) :] + rng.choices(
            vocabulary, k=rng.randint(0, len(words))
        )
        texts.append(
            replace_words(" ".join(mutated_words), [rng.randrange(40)], "other")
        )

    def find_best_match(text):
        def score_template(name, template):
            left, right = (
                set(zip(words, words[1:])) for words in (text.split(), template.split())
            )
            return (
                -Fraction(2 * len(left & right), len(left) + len(right)),
                -len(left & right),
                name,
            )

        return min(score_template(*template) for template in templates)

    scores = enumerate(map(find_best_match, texts))
    expected = [
        (doc_id, name, float(-dice), -overlap)
        for doc_id, (dice, overlap, name) in scores
        if -dice >= Fraction(7, 10)
    ]
    assert 50 < len(expected) < 180
    best_matches = {
        (doc_id, name): (overlap, dice) for doc_id, name, dice, overlap in expected
    }
    for doc_id, text in enumerate(texts):
        for name, overlap, dice in match_windows_brute_force(
            text, templates, Fraction(7, 10)
        ):
            best_matches[doc_id, name] = max(
                best_matches.get((doc_id, name), (0, 0)), (overlap, float(dice))
            )
    expected = sorted(
        (doc_id, name, dice, overlap)
        for (doc_id, name), (overlap, dice) in best_matches.items()
    )
    assert (
        collect_sorted_rows(
            find_license_matches(
                documents(spark, texts),
                create_df(spark, TEMPLATES_SCHEMA, templates),
                0.7,
            )
        )
        == expected
    )


def test_handles_ties_nulls_duplicates_and_column_name_collisions(spark):
    templates = [
        ("B", "free to use"),
        *[("A", "Free to use.")] * 2,
        (None, "no name"),
        ("C", None),
        ("D", "word"),
    ]
    rows = [
        (None, "free to use"),
        *[(1, "free to use")] * 2,
        (2, None),
        (3, ""),
        (4, "no name"),
        (5, "word"),
    ]
    colliding_cols = dict.fromkeys(["size", "words", "dice"], lit("x"))
    docs = create_df(spark, "doc_id long, text string", rows).withColumns(
        {**colliding_cols, "license": lit("x")}
    )
    actual = collect_sorted_rows(
        scan_licenses(
            docs,
            create_df(spark, TEMPLATES_SCHEMA, templates).withColumns(colliding_cols),
        )
    )
    assert actual == [
        (doc_id, "A", 1.0, ["A"]) if doc_id == 1 else (doc_id, None, None, [])
        for doc_id, _ in rows
    ]


def test_handles_no_templates_or_no_documents(spark, tmp_path):
    assert collect_sorted_rows(
        scan_licenses(documents(spark, ["a b"]), create_df(spark, TEMPLATES_SCHEMA, []))
    ) == [(0, None, None, [])]
    (tmp_path / "Own-1.0.txt").write_text("Free\nto use")
    templates = read_templates(spark, str(tmp_path))
    assert collect_sorted_rows(templates) == [("Own-1.0", "Free\nto use")]
    assert collect_sorted_rows(scan_licenses(documents(spark, []), templates)) == []


def test_query_detects_all_license_notices(spark, corpus_dir):
    markers = {
        "MIT L": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
        "rights res": ALL_RIGHTS_RESERVED,
    }
    docs = read_table_rows(corpus_dir, "documents")
    expected = sorted(
        (
            doc["doc_id"],
            sorted(markers[marker] for marker in markers if marker in doc["text"]),
        )
        for doc in docs
    )
    assert (
        collect_sorted_rows(
            queries.document_licenses(spark, corpus_dir), "doc_id", "licenses"
        )
        == expected
    )
