"""Byte-level BPE: encode whole texts to token ids and decode ids to text.

A word's symbols form a doubly linked list.  A priority queue holds the merge
rank of every neighbouring pair; the lowest rank merges first, and entries
whose symbols have changed since they were queued are skipped.  Each distinct
word is merged once per task and then looked up.  Decoding concatenates the
vocabulary strings of the ids.

The vocabulary is a public ``tokenizers`` JSON file of the byte-level kind
without a normaliser.  It is read once by Spark's driver, from the path given,
and sent to the tasks with the closure.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tracksight.llm.textbytes import SpanHasher, append_columns, code_points, ragged_index

OTHER, LETTER, NUMBER, SPACE = range(4)
_CACHED_WORDS = 300_000
# Stand-ins for token ids: the end of a word, and a symbol that has merged into its left neighbour.
_END, _GONE = (1 << 20) - 2, (1 << 20) - 1
# Word endings that the split keeps together with their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    out, spare = [], 256
    for b in range(256):
        if b in shown:
            out.append(chr(b))
        else:
            out.append(chr(spare))
            spare += 1
    return out


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or other, by code point."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)),
                        np.uint8, 0x110000)
    table[[*range(0x09, 0x0E), 0x85]] = SPACE
    return table


class Vocabulary:
    """Merge ranks and vocabulary strings of one tokenizer file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        vocab = spec["model"]["vocab"]
        symbols = byte_symbols()
        value = {s: b for b, s in enumerate(symbols)}
        self.byte_ids = [vocab[s] for s in symbols]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left] << 20 | vocab[right]] = (rank, vocab[left + right])
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        strings = {i: bytes(value[c] for c in s) for s, i in vocab.items()}
        strings |= {i: s for s, i in self.special.items()}
        ordered = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.lengths = np.array([len(s) for s in ordered], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.blob = np.frombuffer(b"".join(ordered), np.uint8)

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        if word in self.special:
            return [self.special[word]]
        ids = [self.byte_ids[b] for b in word]
        n, merges = len(ids), self.merges
        before, after = list(range(-1, n)), list(range(1, n + 2))
        ids.append(_END)  # pairs with nothing
        queue = [found[0] << 32 | i for i in range(n - 1)
                 if (found := merges.get(ids[i] << 20 | ids[i + 1]))]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i = entry & 0xFFFFFFFF
            j = after[i]
            found = merges.get(ids[i] << 20 | ids[j])
            if found is None or found[0] != entry >> 32:
                continue  # stale: one of the two symbols has merged meanwhile
            ids[i], ids[j] = found[1], _GONE
            k = after[i] = after[j]
            before[k] = i
            if found := merges.get(ids[i] << 20 | ids[k]):
                heapq.heappush(queue, found[0] << 32 | i)
            k = before[i]
            if k >= 0 and (found := merges.get(ids[k] << 20 | ids[i])):
                heapq.heappush(queue, found[0] << 32 | k)
        return [t for t in ids if t < _END]


def split_points(data: np.ndarray, offsets: np.ndarray, special: list[bytes]) -> np.ndarray:
    """Byte starts of the words that merges never cross.

    A word is a run of letters, of numbers or of other signs, with one space
    before it if there is one; the other white space stands alone; an
    apostrophe keeps a short English ending.  Special strings are words of
    their own, and the text on either side is split by itself.
    """
    points, lead = code_points(data)
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    edge = np.zeros(n + 3, bool)  # where a stretch of text begins; the end counts as one
    edge[np.searchsorted(lead, offsets)] = True
    edge[n:] = True
    raw, held = None, []
    for token in special:
        raw = raw if raw is not None else data.tobytes()
        at = raw.find(token)
        while at >= 0:
            if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(token) - 1, "right"):
                first = int(np.searchsorted(lead, at))
                held.append((first, first + len(token.decode())))
                edge[list(held[-1])] = True
            at = raw.find(token, at + len(token))

    kind = character_classes()[points]
    cut = edge[:n].copy()
    cut[1:] |= kind[1:] != kind[:-1]
    # The last blank before a word: a space joins the word, another blank stands alone.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:n])
    cut[last] = True
    cut[last[points[last] == 0x20] + 1] = False

    quote = np.flatnonzero((points == 0x27) & cut)
    if len(quote):
        padded = np.concatenate([points, np.zeros(3, points.dtype)])
        for tail in _CONTRACTIONS:
            fits = np.ones(len(quote), bool)
            for k, c in enumerate(tail, 1):
                fits &= (padded[quote + k] == ord(c)) & ~edge[quote + k]
            at = quote[fits]
            cut[at + 1] = False
            at = at[at + 1 + len(tail) < n]
            cut[at + 1 + len(tail)] = True
    for first, end in held:
        cut[first + 1: end] = False
    return lead[cut]


def load_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as f:
        return Vocabulary(f.read())


def encoder(vocabulary: Vocabulary):
    """A function from one text piece to the token ids of its rows."""
    cache: dict[bytes, list[int]] = {}

    def encode(data: np.ndarray, offsets: np.ndarray):
        starts = split_points(data, offsets, list(vocabulary.special))
        ends = np.append(starts[1:], len(data))[: len(starts)]
        _, first, which = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
        if len(cache) > _CACHED_WORDS:
            cache.clear()
        raw, found = data.tobytes(), []
        for s, e in zip(starts[first].tolist(), ends[first].tolist()):
            word = raw[s:e]
            ids = cache.get(word)
            if ids is None:
                ids = cache[word] = vocabulary.encode_word(word)
            found.append(ids)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((t for ids in found for t in ids), np.int32, int(lengths.sum()))
        each = lengths[which]
        ids = flat[ragged_index((np.cumsum(lengths) - lengths)[which], each)]
        ends_at = np.concatenate([[0], np.cumsum(each)])
        rows = ends_at[np.searchsorted(starts, offsets)]
        return [pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids, pa.int32()))]

    return encode


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts of rows of ids; bytes that are no valid UTF-8 become replacement characters."""
    lengths = vocabulary.lengths[ids]
    data = vocabulary.blob[ragged_index(vocabulary.starts[ids], lengths)]
    at = np.concatenate([[0], np.cumsum(lengths)])[bounds]
    raw = data.tobytes()
    inner = at[at < len(data)]
    try:
        raw.decode()
        whole = not len(inner) or bool(((data[inner] & 0xC0) != 0x80).all())
    except UnicodeDecodeError:
        whole = False
    if whole:
        return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(raw))
    return pa.array([raw[i:j].decode(errors="replace") for i, j in zip(at[:-1], at[1:])], pa.string())


def encode_texts(df: DataFrame, tokenizer_path: str, text_col: str = "text",
                 ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array of integers.

    Null and empty texts give an empty array.  Rows keep all other columns;
    repeated rows are encoded alike.  The pass has no shuffle.
    """
    vocabulary = load_vocabulary(tokenizer_path)
    return append_columns(df, text_col, [T.StructField(ids_col, T.ArrayType(T.IntegerType()))],
                          lambda: encoder(vocabulary))


def decode_texts(df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids",
                 text_col: str = "decoded") -> DataFrame:
    """Add the text that each array of token ids stands for; a null or empty array gives an empty text."""
    vocabulary = load_vocabulary(tokenizer_path)
    fields = [f for f in df.schema.fields if f.name.lower() != text_col.lower()]
    df = df.select(*[df[f"`{f.name}`"] for f in fields])
    at = [f.name for f in fields].index(ids_col)

    def run(batches):
        for batch in batches:
            column = batch.column(at)
            if column.null_count:
                column = pa.array([x or [] for x in column.to_pylist()], column.type)
            bounds = column.offsets.to_numpy().astype(np.int64)
            ids = column.values.to_numpy(zero_copy_only=False)
            step, parts = 1 << 18, []
            row = 0
            while row < len(column):
                end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + step, "right")) - 1)
                end = min(end, len(column))
                parts.append(decode_ids(vocabulary, ids[bounds[row]: bounds[end]],
                                        bounds[row: end + 1] - bounds[row]))
                row = end
            if parts:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.concat_arrays(parts)],
                                                 names=[*batch.schema.names, text_col])

    return df.mapInArrow(run, T.StructType([*fields, T.StructField(text_col, T.StringType())]))
