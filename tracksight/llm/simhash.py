"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

A 64-bit fingerprint is eight positional bytes.  Two changed bits touch at
most two of them, so linked fingerprints agree in at least six.  The inverted
index therefore lists fingerprints under four of their positional bytes (six
ways to choose two of four byte pairs): every linked pair meets in a list,
while a list by one byte would hold a 256th of the corpus.  Pairs of a list
pass when they share six positional bytes in all, and are then verified on
their bits.

Equal fingerprints are one entry.  In a list too long for pairs, each entry
names itself and its one-bit variants: entries within two bits of each other
share a name, and all others do not, so the links come out whole with a
number of rows in proportion to the list.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksight.llm.components import connected_components
from tracksight.llm.textbytes import append_columns

PAIRED_LIST = 16
MAX_BITS = 2
_HASH_SEED = 42
_CHUNK = 1 << 16


def _fingerprints(shingle_words: int):
    def apply(data: np.ndarray, offsets: np.ndarray):
        raw = data.tobytes().lower()  # A-Z only, as these are bytes
        out = np.zeros(len(offsets) - 1, np.uint64)
        for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            words = raw[start:end].split()
            if not words:
                continue
            if len(words) <= shingle_words:
                out[row] = xxhash.xxh64_intdigest(b" ".join(words), _HASH_SEED)
                continue
            shingles = map(b" ".join, zip(*[words[k:] for k in range(shingle_words)]))
            count = len(words) - shingle_words + 1
            hashes = np.fromiter((xxhash.xxh64_intdigest(s, _HASH_SEED) for s in shingles), np.uint64, count)
            ones = np.zeros(64, np.int64)
            for k in range(0, count, _CHUNK):
                part = hashes[k: k + _CHUNK].view(np.uint8).reshape(-1, 8)
                ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            out[row] = np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0]
        return [out.view(np.int64)]

    return apply


def add_fingerprints(df: DataFrame, text_col: str = "text", shingle_words: int = 3,
                     out_col: str = "fingerprint") -> DataFrame:
    """Add each whole text's SimHash as a signed 64-bit integer.

    Words are lower-cased (A-Z) runs of anything but white space.  A text
    with fewer words than a shingle is one shingle; a null or wordless text
    has fingerprint 0.
    """
    return append_columns(df, text_col, [T.StructField(out_col, T.LongType())],
                          lambda: _fingerprints(shingle_words))


def _byte_pair(fp, k: int):
    return F.shiftrightunsigned(fp, 16 * k).bitwiseAND(F.lit(0xFFFF))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within two bits of each other.

    ``prints`` has one column ``fp`` of distinct fingerprints.
    """
    fp = F.col("fp")
    keys = F.array(*[
        F.struct(F.lit(16 * i + j).alias("slot"),
                 F.shiftleft(_byte_pair(fp, i), 16).bitwiseOR(_byte_pair(fp, j)).alias("bytes"))
        for i, j in combinations(range(4), 2)])
    index = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.slot", "k.bytes")
    sizes = index.groupBy("slot", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    listed = index.join(sizes, ["slot", "bytes"]).checkpoint()

    short = listed.where(F.col("n") <= PAIRED_LIST)
    differing = F.expr("a ^ b")
    shared = sum((F.shiftrightunsigned(differing, 8 * k).bitwiseAND(F.lit(0xFF)) == 0).cast("int") for k in range(8))
    pairs = (short.select("slot", "bytes", F.col("fp").alias("a"))
             .join(short.select("slot", "bytes", F.col("fp").alias("b")), ["slot", "bytes"])
             .where((F.col("a") < F.col("b")) & (shared >= 8 - MAX_BITS) & (F.bit_count(differing) <= MAX_BITS))
             .select("a", "b"))

    variants = F.array(fp, *[F.expr(f"fp ^ shiftleft(1L, {b})") for b in range(64)])
    named = listed.where(F.col("n") > PAIRED_LIST).select("fp").distinct().select("fp", F.explode(variants).alias("name"))
    hubs = named.groupBy("name").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1")
    return pairs.union(named.join(hubs, "name").select(F.col("fp").alias("a"), "b").where("a != b"))


def _grouped(df: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Id, fingerprint, component_id and group of every row; a group is named by one of its fingerprints."""
    rows = add_fingerprints(df.select(F.col(id_col), F.col(text_col)), text_col, shingle_words).select(
        F.col(id_col), "fingerprint").checkpoint()
    prints = rows.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(id_col).alias("first")).checkpoint()
    groups = connected_components(fingerprint_links(prints.select("fp")))
    joined = prints.join(groups, prints["fp"] == groups["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("group"))
    least = joined.groupBy("group").agg(F.min("first").alias("component_id"))
    labels = joined.join(least, "group").select(F.col("fp").alias("fingerprint"), "component_id", "group")
    return rows.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id", "group")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """Return id, fingerprint and component_id, the smallest id that links of two bits can reach.

    Copies meet in their fingerprint before anything is compared, so a group
    of copies costs one index entry.  Wordless texts share fingerprint 0 and
    link like any other.  Repeated rows are returned as often as they occur;
    an empty table gives an empty result.
    """
    return _grouped(df, id_col, text_col, shingle_words).drop("group")


def keep_one_per_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3) -> DataFrame:
    """One row of ``df`` for each near-duplicate group, that with the smallest id; all columns stay.

    Rows that share an id are told apart by their fingerprints, so a repeated
    row stays once and another text under the same id stays too.  Rows without
    an id are kept, as nothing can name them as a copy.
    """
    groups = _grouped(df, id_col, text_col, shingle_words).checkpoint()
    others = groups.where(F.col(id_col) != F.col("component_id")).select(id_col)
    repeated = groups.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col).checkpoint()
    if repeated.isEmpty():
        return df.join(others, id_col, "left_anti")
    single = df.join(others.union(repeated).distinct(), id_col, "left_anti")
    first = (groups.join(repeated, id_col, "left_semi").where(F.col(id_col) == F.col("component_id"))
             .select(id_col, F.col("fingerprint").alias("_print"), F.col("group").alias("_group")).distinct())
    again = add_fingerprints(df.join(repeated, id_col, "left_semi"), text_col, shingle_words, "_print")
    kept = again.join(first, [id_col, "_print"]).dropDuplicates(["_group"])
    return single.select(*[f"`{c}`" for c in df.columns]).union(kept.select(*[f"`{c}`" for c in df.columns]))
