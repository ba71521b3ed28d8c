"""Token counts of a corpus as an exact histogram of encoded lengths.

The histogram answers, for every context limit, how many documents fit, how many tokens there are,
and how many remain if longer documents are cut.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakreel.llm.tables import read

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_GAP = 10_000


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level BPE encoding from the content of a rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def count_tokens(encoding: tiktoken.Encoding, text: str, long_gap: int = LONG_GAP) -> int:
    """Number of tokens of a text.

    The split pattern fails on very long white space. It makes one piece of such a gap, except for the last character
    before more text, so gaps of ``long_gap`` characters or more are encoded by themselves.
    """
    total = start = 0
    for gap in regex.finditer(rf"\p{{White_Space}}{{{long_gap},}}+", text):
        end = gap.end() - (gap.end() < len(text))
        total += len(encoding.encode_ordinary(text[start:gap.start()])) + len(encoding._encode_single_piece(text[gap.start():end]))
        start = end
    return total + len(encoding.encode_ordinary(text[start:]))


def length_counts(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Number of documents per encoded length (``length``, ``n_docs``); a null text has length 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, found = encoder(ranks), Counter()
        for batch in batches:
            found.update(count_tokens(encoding, t.as_py() or "") for t in batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], ["length", "n_docs"])

    counted = docs.select(text).mapInArrow(run, "length long, n_docs long")
    return counted.groupBy("length").agg(F.sum("n_docs").alias("n_docs"))


def limits(counts: DataFrame) -> DataFrame:
    """For every length that occurs, taken as a context limit: what fits and what is cut.

    ``docs_within`` and ``tokens_within`` count documents up to the limit, ``share_within`` their
    share (so the q-quantile is the first limit with a share of at least q), ``truncated_tokens`` all
    tokens left when longer documents are cut, ``total_tokens`` those of the whole documents. Between
    two listed limits, ``truncated_tokens`` rises by the number of longer documents per token. The
    windows see one row per distinct length, which the longest document bounds.
    """
    up = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    every = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("length") * F.col("n_docs")
    sums = counts.select(
        F.col("length").alias("context_limit"), "n_docs", F.sum("n_docs").over(up).alias("docs_within"), F.sum(tokens).over(up).alias("tokens_within"),
        F.sum("n_docs").over(every).alias("total_docs"), F.sum(tokens).over(every).alias("total_tokens"))
    longer = F.col("total_docs") - F.col("docs_within")
    return sums.withColumn("share_within", F.col("docs_within") / F.col("total_docs")).withColumn(
        "truncated_tokens", F.col("tokens_within") + longer * F.col("context_limit"))


def token_limits(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals of ``documents`` for every context limit."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        ranks = f.read()
    return limits(length_counts(read(spark, root, "documents"), ranks))
