"""Count tokens per section of a text, from one encoding of the whole text.

Encoding sections one by one would count differently from training, which sees whole texts.
Here the text is encoded once, each token is mapped to its span of bytes, and spans are matched
to the sections' intervals. A token that crosses a boundary counts for the section that holds
its middle byte, the earlier of two middle bytes; so every token counts exactly once.

Defined cases: a null or empty text has no tokens and no sections; repeated rows count alike.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file, and the bytes in each of its tokens."""
    pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(pairs.values()) + 1, np.int64)
    lengths[list(pairs.values())] = [len(token) for token in pairs]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=pairs, special_tokens={}), lengths


def count_by_section(lengths: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, int]:
    """(tokens per section, tokens that cross a boundary) for tokens of the given lengths.

    Section i covers the bytes from ``bounds[i]`` up to ``bounds[i + 1]``.
    """
    ends = np.cumsum(lengths)
    starts = ends - lengths
    section = np.searchsorted(bounds, (starts + ends - 1) // 2, "right") - 1
    crossing = np.searchsorted(bounds, starts, "right") != np.searchsorted(bounds, ends - 1, "right")
    return np.bincount(section, minlength=len(bounds) - 1), int(crossing.sum())


def line_bounds(data: bytes) -> np.ndarray:
    """Bounds of the lines of a text; a line includes the break that ends it."""
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    return np.unique(np.concatenate(([0], breaks, [len(data)])))


def tokens_by_line(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """doc_id, n_tokens, n_crossing and line_tokens, the tokens of each line in order."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("n_tokens long, n_crossing long, line_tokens array<long>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding, lengths = _encoding(ranks.value)
        for texts in batches:
            rows = []
            for text in texts:
                if not text:
                    rows.append((0, 0, []))
                    continue
                tokens = encoding.encode_to_numpy(text, disallowed_special=())
                lines, crossing = count_by_section(lengths[tokens], line_bounds(text.encode()))
                rows.append((len(tokens), crossing, lines))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_crossing", "line_tokens"])

    return docs.select("doc_id", count("text").alias("x")).select("doc_id", "x.*")
