"""Sampled SentencePiece segmentation that can be repeated and decodes to the exact text.

A text is read as UTF-8 bytes, with the word mark of the vocabulary as a plain space. All ways to cut
a word into vocabulary pieces form a lattice. A forward pass sums the weights of all paths to each
position, a backward pass draws one path in proportion to its weight, with random numbers fixed by
the row's key and the position. Characters without a piece are spelled as byte pieces, so nothing is
normalised or lost.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from peakreel.llm.tables import read
from peakreel.llm.words import _BACK, _BYTE_VALUES, _STEP, chunks, mix, powers, text_bytes

MODEL = "piece_bpe_32k.model"
SEED = 29
UNIT_BYTES = 64
CHUNK_BYTES = 1 << 20  # text segmented at once; the lattice takes about a hundred times as much memory
PER_BYTE = 20.0  # scales path weights so that they stay within a double; it cancels in every draw
FILTER_BITS = 19


class Vocabulary:
    """Pieces of a SentencePiece model as byte strings, with weights and a hash index.

    Pieces are weighed by their place in the vocabulary (1 / place), which follows frequency.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [b""] * processor.get_piece_size()
        self.byte_ids = np.zeros(256, np.int32)
        ids = []
        for i in range(len(self.pieces)):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.pieces[i] = bytes([int(piece[3:5], 16)])
                self.byte_ids[self.pieces[i][0]] = i
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                self.pieces[i] = piece.replace("▁", " ").encode()
                ids.append(i)
        self.ids = np.array(ids, np.int32)
        self.lengths = np.array([len(p) for p in self.pieces])
        self.body = np.frombuffer(b"".join(self.pieces), np.uint8)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.sizes = sorted({int(self.lengths[i]) for i in ids})
        hashes = np.array([np.sum(_BYTE_VALUES[np.frombuffer(self.pieces[i], np.uint8)] * powers(_STEP, len(self.pieces[i]))) for i in ids], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], self.ids[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self._slot(self.hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(_STEP)) >> np.uint64(64 - FILTER_BITS)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that are pieces, and their ids."""
        maybe = np.flatnonzero(self.seen[self._slot(hashes)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        right = self.hashes[at] == hashes[maybe]
        return maybe[right], self.ids[at[right]]

    def decode(self, ids: np.ndarray) -> bytes:
        """The exact bytes that a sequence of ids spells."""
        lengths = self.lengths[ids]
        shift = self.offsets[ids] - (np.cumsum(lengths) - lengths)
        return self.body[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


def pieces_in(words: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each piece length, longest first, with the places and ids of the pieces that lie inside a word."""
    n = len(words)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[words] * powers(_STEP, n), out=sums[1:])
    back = powers(_BACK, n)
    room = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    for size in reversed([s for s in vocabulary.sizes if s <= n]):
        begins, found = vocabulary.find((sums[size:] - sums[:-size]) * back[:n - size + 1])
        inside = room[begins] >= size
        yield size, begins[inside], found[inside]


def cut_units(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Where words with their leading spaces begin; a run of over 64 bytes is also cut wherever no piece could cross."""
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    begins[1:-1] |= (data[1:] == 0x20) & (data[:-1] != 0x20) | (data[:-1] == 0x0A)
    units = np.flatnonzero(begins)
    lengths = np.diff(units)
    long = np.flatnonzero(lengths > UNIT_BYTES)
    if not len(long):
        return units
    first = np.cumsum([0, *lengths[long]])
    where = np.repeat(units[long] - first[:-1], lengths[long]) + np.arange(first[-1])
    runs = data[where]
    crossed = np.zeros(len(runs) + 1, np.int32)
    for size, found, _ in pieces_in(runs, first, vocabulary):
        if size > 1:  # a place has one piece of each length at most
            crossed[found + 1] += 1
            crossed[found + size] -= 1
    free = (np.cumsum(crossed[:-1]) == 0) & ((runs & 0xC0) != 0x80)
    return np.union1d(units, where[free])


def _lattice(words: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Draw tables for the distinct words laid out in ``words``: for every end position, its edges in a row.

    Returns per end position the first edge, and per edge the cumulative probability, length and id.
    """
    n, lengths = len(words), np.diff(first)
    unit = np.repeat(np.arange(len(first) - 1), lengths)
    lead = (words & 0xC0) != 0x80
    char = np.cumsum(lead) - 1
    leads = np.flatnonzero(lead)
    width = np.diff(np.append(leads, n))
    spelled = np.ones(len(leads), bool)
    edges = []
    for size, begins, found in pieces_in(words, first, vocabulary):
        whole = lead[begins] & (width[char[begins]] == size)
        spelled[char[begins[whole]]] = False
        edges.append((begins + size - 1, np.full(len(begins), size, np.int32), found, PER_BYTE ** size / (found + 1.0)))
    alone = np.flatnonzero(spelled[char])
    edges.append((alone, np.ones(len(alone), np.int32), vocabulary.byte_ids[words[alone]], np.full(len(alone), PER_BYTE / len(vocabulary.pieces))))
    end, size, ids, weight = (np.concatenate(x) for x in zip(*edges, strict=True))
    order = np.argsort(end, kind="stable")
    end, size, ids, weight = (x[order] for x in (end, size, ids, weight))
    # paths[i] sums all paths to the end of byte i, for all words' first bytes, then second bytes, ...
    longest = int(lengths.max())
    step = (end - first[unit[end]]).astype(np.int16 if longest < 1 << 15 else np.int64)
    order = np.argsort(step, kind="stable")
    cuts = np.searchsorted(step[order], np.arange(longest + 1))
    paths = np.zeros(n)
    reach = np.arange(1, max(vocabulary.sizes) + 1)
    for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
        if i and i % UNIT_BYTES == 0:  # bring the sums that later pieces build on back to about 1, by powers of two
            last = (first[:-1][lengths > i] + i)[:, None] - reach
            paths[last] = np.ldexp(paths[last], -np.frexp(paths[last].max(axis=1, keepdims=True))[1])
        if a == b:  # no piece ends here, as within a character
            continue
        now = order[a:b]
        ends, sizes = end[now], size[now]
        sums_here = weight[now] * np.where(sizes > i, 1.0, paths[ends - sizes])
        weight[now] = sums_here
        heads = np.flatnonzero(np.diff(ends, prepend=-1))
        paths[ends[heads]] = np.add.reduceat(sums_here, heads)
    heads = np.flatnonzero(np.diff(end, prepend=-1))
    weight /= np.repeat(np.add.reduceat(weight, heads), np.diff(np.append(heads, len(end))))
    # Each position's own running sum: a sum over all would round by what else is in the batch.
    total, count = weight, np.diff(np.append(heads, len(end)))
    for i in range(1, int(count.max())):
        heads_left = heads[count > i]
        total[heads_left + i] += total[heads_left + i - 1]
    total[np.append(heads[1:], len(end)) - 1] = np.inf
    edge = np.zeros(n, np.int64)
    edge[end[heads]] = heads
    return edge, total, size, ids


def sample(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Segment all rows; returns the piece ids in order and each row's first one."""
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    units = cut_units(data, offsets, vocabulary)
    begins, lengths = units[:-1], np.diff(units)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_STEP, len(data)), out=sums[1:])
    hashes = mix((sums[units[1:]] - sums[begins]) * powers(_BACK, len(data))[begins])
    _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
    first = np.cumsum([0, *lengths[one]])
    words = data[np.repeat(begins[one] - first[:-1], lengths[one]) + np.arange(first[-1])]
    edge, total, size, ids = _lattice(words, first, vocabulary)
    row = np.searchsorted(offsets, begins, "right") - 1
    seeds = keys[row] - offsets[row].astype(np.uint64) * np.uint64(_STEP)
    found = np.zeros(len(data), np.int32)
    place, left = begins + lengths, lengths.copy()
    shift = first[which] - begins
    while len(place):
        chance = (mix(seeds + place.astype(np.uint64) * np.uint64(_STEP)) >> np.uint64(11)) * 2.0**-53
        at = edge[place + shift - 1]
        late = np.flatnonzero(chance > total[at])
        while len(late):
            at[late] += 1
            late = late[chance[late] > total[at[late]]]
        place = place - size[at]
        left = left - size[at]
        found[place] = ids[at] + 1
        on = left > 0
        place, left, shift, seeds = place[on], left[on], shift[on], seeds[on]
    kept = np.flatnonzero(found)
    return found[kept] - 1, np.searchsorted(kept, offsets)


def encode(docs: DataFrame, model: bytes, keep: list[str], key: str = "doc_id", seed: int = SEED) -> DataFrame:
    """Segment every text into piece ids.

    Returns the columns named in ``keep`` (but for those called like a result), ``pieces`` (array of ids; null for a null text, empty for an
    empty one) and ``lossless``, whether decoding gives back the exact text. Rows with the same key and
    text get the same pieces, whatever the partitioning.
    """
    rows = docs.select(F.struct(F.lit(None).alias("_"), *(c for c in keep if c not in ("pieces", "lossless"))).alias("row"), "text", F.xxhash64(F.lit(seed), F.col(key)).alias("seed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model)
        for batch in batches:
            for part in chunks(batch, limit=CHUNK_BYTES):
                data, offsets = text_bytes(part.column("text"))
                ids, first = sample(data, offsets, part.column("seed").to_numpy().view(np.uint64), vocabulary)
                back = vocabulary.decode(ids)
                ends = np.concatenate(([0], np.cumsum(vocabulary.lengths[ids])))[first]
                body = data.tobytes()
                same = [body[a:b] == back[c:d] for a, b, c, d in zip(offsets, offsets[1:], ends, ends[1:], strict=False)]
                null = part.column("text").is_null().to_numpy(zero_copy_only=False)
                starts = pa.array(first.astype(np.int32), mask=np.append(null, False))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.ListArray.from_arrays(starts, pa.array(ids)), pa.array(same)], ["row", "pieces", "lossless"])

    schema = rows.select("row").schema.add("pieces", ArrayType(IntegerType())).add("lossless", "boolean")
    return rows.mapInArrow(run, schema).select("row.*", "pieces", "lossless").drop("_")


def decode(encoded: DataFrame, model: bytes, pieces: str = "pieces") -> DataFrame:
    """Add ``text``, the exact text that ``pieces`` spells (null for null)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model)
        for batch in batches:
            texts = [None if ids is None else vocabulary.decode(np.array(ids, np.int64)).decode() for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    rows = encoded.select(F.struct(*(c for c in encoded.columns if c != "text")).alias("row"), pieces)
    return rows.mapInArrow(run, rows.select("row").schema.add("text", "string")).select("row.*", "text")


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The content of the SentencePiece model in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Sampled piece ids of every document of ``documents``."""
    return encode(read(spark, root, "documents"), read_model(), ["doc_id"]).withColumn("n_pieces", F.size("pieces"))
