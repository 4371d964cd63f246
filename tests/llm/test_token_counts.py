import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from slabhouse.llm.token_counts import count_tokens, list_token_files
from tests.support import create_df, collect_sorted_rows

END = 257


def pack_tokens_sequentially(filename, tokens):
    rows, start = [], 0
    for offset, token in enumerate(tokens):
        if token == END:
            rows.append((filename, len(rows), start, offset - start, True))
            start = offset + 1
    return rows + [(filename, len(rows), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize("dtype, block_tokens", [("<u2", 16), (">u4", 1 << 20)])
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    tokens_by_file = {
        "mixed.bin": np.random.default_rng(0)
        .choice([1, 256, 7, END], 300, p=[0.4, 0.4, 0.1, 0.1])
        .tolist(),
        "borders.bin": [END, END, *[1] * 13, END, END, *[1] * 200, END],
        "open%20end.bin": [1, END, *[1] * 46],
        "endless.bin": [1] * 40,
        "empty.bin": [],
    }
    for filename, tokens in tokens_by_file.items():
        (tmp_path / filename.replace("%20", " ")).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\x01"
        )
    (tmp_path / "notes.txt").write_text("not a token file")
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), END, dtype, block_tokens
    )
    expected = sorted(
        row
        for filename, tokens in tokens_by_file.items()
        for row in pack_tokens_sequentially(filename, tokens)
    )
    assert (
        collect_sorted_rows(
            counts_df.withColumn("file", substring_index("file", "/", -1))
        )
        == expected
    )


def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(
    spark, tmp_path
):
    assert (
        collect_sorted_rows(count_tokens(list_token_files(spark, str(tmp_path)), END))
        == []
    )
    path = tmp_path / "one.bin"
    np.array([5, END], "<u2").tofile(path)
    rows = [
        (str(path), 4, 1),
        (str(path), 4, 2),
        (None, 4, 3),
        ("missing.bin", None, 4),
    ]
    files_df = create_df(spark, "file string, bytes long, block int", rows)
    assert collect_sorted_rows(count_tokens(files_df, END)) == [
        (str(path), 0, 0, 1, True)
    ]
