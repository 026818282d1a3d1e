"""Separator search over made-up token files, with documents that cross blocks."""

import tempfile

import numpy as np

from tezgah.llm.token_counts import count_tokens, read_token_files


def test_counts_across_blocks(spark):
    folder, want = tempfile.mkdtemp(prefix="tezgah-tokens-"), []
    for name, lengths in {"a": [3, 0, 25, 1, 9], "b": [40]}.items():
        np.concatenate([[5] * n + [9] for n in lengths]).astype("<u4").tofile(f"{folder}/{name}")
        want += [(name, k, n) for k, n in enumerate(lengths)]
    got = count_tokens(read_token_files(spark, folder, block=7), 9).collect()
    assert sorted((r.file[-1], r.document, r.n_tokens) for r in got) == want


def test_file_of_more_than_2_gb(spark):
    folder, length = tempfile.mkdtemp(prefix="tezgah-tokens-"), (1 << 29) + 5
    with open(f"{folder}/a", "wb") as file:  # all zeros but for the end, so it takes no room on disk
        file.seek(4 * length)
        file.write(np.array([9, 5, 9], "<u4").tobytes())
    got = count_tokens(read_token_files(spark, folder, block=1 << 22), 9).collect()
    assert sorted((r.document, r.n_tokens) for r in got) == [(0, length), (1, 1)]
