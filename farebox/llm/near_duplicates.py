"""Near-duplicate documents by MinHash.

Each text becomes the set of its five-word shingles. MinHash samples of the
set give bands, and documents that share a band become candidates. The same
samples are folded into an odd sketch: each sample flips one bit of a bitmap,
so the number of differing bits between two bitmaps tells how many samples
differ, most precisely where texts are most alike. Candidates that pass this
test are confirmed on their full shingle sets.

Documents sharing a band are never paired with one another wholesale. They
are first compared with one document of the group, its pivot; whoever is
linked, directly or through others, needs no further comparison. Where some
are left, the group is parted by what its texts have and the pivot lacks: if
all that two texts share is in the pivot as well, and neither is shorter than
it, they are no more alike than each is to the pivot. So two texts that the
pivot does not link can only be near duplicates if they share a shingle that
it lacks, or if one of them is short. Only such pairs are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.corpus import read_table, stored
from farebox.llm.shingles import in_parts, mix, shingle_sets

BANDS, ROWS = 20, 5
SKETCH_BITS = 512
#: Two texts are near duplicates from this percentage of shared shingles on.
SIMILAR_PERCENT = 85

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
_SIGNATURE = "n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"


def _signatures(texts: list[str]) -> pd.DataFrame:
    """Per text: the size and a 128-bit hash of its shingle set, its band keys and its odd sketch."""
    sets = shingle_sets(texts)
    full = [i for i, s in enumerate(sets) if len(s)]
    bands = np.zeros((len(texts), BANDS), np.uint64)
    sketch = np.zeros((len(texts), SKETCH_BITS // 64), np.uint64)
    identity = np.zeros((len(texts), 2), np.uint64)
    if full:
        flat = np.concatenate([sets[i] for i in full])
        begin = np.cumsum([0] + [len(sets[i]) for i in full[:-1]])
        samples = np.empty((len(full), len(_SEEDS)), np.uint64)
        for k, seed in enumerate(_SEEDS):
            samples[:, k] = np.minimum.reduceat((flat ^ seed) * (seed | np.uint64(1)), begin)
        identity[full, 0] = np.add.reduceat(mix(flat), begin)
        identity[full, 1] = np.add.reduceat(mix(flat ^ _SEEDS[0]), begin)
        tagged = mix(samples + _SEEDS)
        keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(full), 0)
        for r in range(ROWS):
            keys = mix(keys * np.uint64(31) + tagged[:, r::ROWS])
        bands[full] = keys
        bit = tagged % np.uint64(SKETCH_BITS)
        odd = np.zeros((len(full), SKETCH_BITS), np.uint8)
        np.bitwise_xor.at(odd, (np.arange(len(full))[:, None], bit.astype(np.int64)), 1)
        sketch[full] = np.packbits(odd, axis=1).view(np.uint64)
    return pd.DataFrame({"n_shingles": [len(s) for s in sets], "set_a": identity[:, 0].view(np.int64),
                         "set_b": identity[:, 1].view(np.int64), "bands": list(bands.view(np.int64)),
                         "sketch": list(sketch.view(np.int64))})


def _signed(texts: pd.Series) -> pd.DataFrame:
    return pd.concat([_signatures(part) for part in in_parts(texts)], ignore_index=True)


def _confirmed(percent: int):
    """Whether two texts share at least ``percent`` of their shingles, counted on the full sets."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        pairs = list(zip(left, right))
        for k in range(0, len(pairs), 200):
            part = pairs[k:k + 200]
            distinct = list(dict.fromkeys(t for pair in part for t in pair))
            sets = dict(zip(distinct, shingle_sets(distinct)))
            for a, b in part:
                both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                out.append(100 * both >= percent * (len(sets[a]) + len(sets[b]) - both))
        return pd.Series(out)

    return similar


def _apart_from_pivot(percent: int):
    """What tells a text from its group's pivot: its size, what both share, and shingles that the pivot lacks.

    Near duplicates that share any such shingle share a known number of them
    at least, so one of those is among the first ones of both texts when
    sorted; the last ones are left out.
    """

    @F.pandas_udf("size long, common long, own array<long>")
    def apart(texts: pd.Series, pivots: pd.Series) -> pd.DataFrame:
        rows = []
        for k in range(0, len(texts), 200):
            part = slice(k, k + 200)
            distinct = list(dict.fromkeys([*texts[part], *pivots[part]]))
            sets = dict(zip(distinct, shingle_sets(distinct)))
            for text, pivot in zip(texts[part], pivots[part]):
                own = np.setdiff1d(sets[text], sets[pivot], assume_unique=True)
                size = len(sets[text])
                common = size - len(own)
                least = max(-((100 * common - percent * size) // 100), 1)
                rows.append((size, common, own[:max(len(own) - least + 1, 0)].view(np.int64)))
        return pd.DataFrame(rows, columns=["size", "common", "own"])

    return apart


def most_bits(percent: int) -> int:
    """In how many sketch bits two texts of that similarity may differ: five standard deviations more than expected."""
    samples, differ = BANDS * ROWS, 1 - percent / 100
    flips = 2 * samples * differ
    apart = (1 - 2 / SKETCH_BITS) ** flips
    variance = 4 * apart ** 2 * samples * differ * (1 - differ) + 2 * flips ** 2 / SKETCH_BITS
    return math.ceil(SKETCH_BITS / 2 * (1 - apart) + 5 * math.sqrt(variance))


def _differing_bits(one: str, two: str) -> Column:
    return F.aggregate(F.zip_with(one, two, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)


def _links(pairs: DataFrame, signatures: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are near duplicates: by their sketches first, then by their full sets."""
    sketches = signatures.select("doc_id", "sketch")
    close = (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
             .filter(_differing_bits("sketch_a", "sketch_b") <= most_bits(percent)).select("a", "b"))
    return stored(close.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                  .filter(_confirmed(percent)("text_a", "text_b")).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Groups of near duplicates.

    Returns one row per document: doc_id, n_shingles (size of its shingle
    set), component_id (the smallest doc_id it is linked to, directly or
    through others, itself included) and kept (whether that is its own).

    A text with fewer than five words is one shingle; null, empty and blank
    texts have none and are linked with nothing. Repeated rows of one doc_id
    count once, rows without a doc_id are left out, other columns are
    ignored, an empty input gives an empty result.
    """
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signature = F.pandas_udf(_signed, _SIGNATURE)
    signed = stored(texts.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*"), "signatures")
    # Equal sets are linked at once; one document stands for all of them from here on.
    same = (signed.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")))
    copies = signed.join(same, ["set_a", "set_b"]).filter("doc_id != first_id").select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    firsts = signed.join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    banded = banded.join(shared, "band")
    # How many others a document meets: most for the text that a group's copies were made from.
    met = banded.groupBy("doc_id").agg(F.sum("n").alias("met"))
    banded = stored(banded.join(met, "doc_id").select("doc_id", "band", "met"), "bands")

    # All bands of a group agree on the pivot in its middle, to which most copies are closer than to one another.
    members = banded.select(F.col("band").alias("key"), "doc_id", F.struct(-F.col("met"), "doc_id").alias("order"))
    pivots = _pivots(members)
    links = _links(_with_pivot(members, pivots), firsts, texts, percent)
    members = _parted(_labelled(members, components(links)), pivots, texts, percent)
    # Each part takes a pivot of its own, and whoever is still unconnected meets the others of its part.
    links = links.unionAll(_links(_with_pivot(members, _pivots(members)), firsts, texts, percent))
    members = _labelled(members, components(links))
    links = links.unionAll(_links(_unconnected(members, firsts, percent), firsts, texts, percent))

    groups = components(links.unionAll(copies))
    return (signed.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
            .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _pivots(members: DataFrame) -> DataFrame:
    """The first member of each group."""
    return members.groupBy("key").agg(F.min_by("doc_id", "order").alias("pivot"))


def _with_pivot(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Each member (a) with the pivots (b) of its groups."""
    return (members.join(pivots, "key").filter("doc_id != pivot")
            .select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct())


def _labelled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members with their component so far, in those groups that hold several components."""
    every = (members.drop("component").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
             .withColumn("component", F.coalesce("component", "doc_id")))
    return stored(_in_several(every), "groups")


def _in_several(members: DataFrame) -> DataFrame:
    split = (members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low != high").select("key"))
    return members.join(split, "key")


def _parted(members: DataFrame, pivots: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Groups parted so that every two near duplicates without a common component still share one.

    Returns key, doc_id, component, order, size and most: the largest size of
    a near duplicate in that part, null for any.
    """
    led = members.join(pivots, "key")
    unique = texts.dropDuplicates(["doc_id"])
    apart = stored(_with_pivot(members, pivots).join(unique.toDF("a", "text"), "a").join(unique.toDF("b", "pivot_text"), "b")
                   .select(F.col("a").alias("doc_id"), F.col("b").alias("pivot"),
                           _apart_from_pivot(percent)("text", "pivot_text").alias("d"))
                   .select("doc_id", "pivot", "d.*"), "apart")
    order = F.struct(F.xxhash64("doc_id").alias("met"), "doc_id").alias("order")
    by_shingle = (apart.join(led.select("doc_id", "pivot", "component").distinct(), ["doc_id", "pivot"])
                  .select("pivot", "doc_id", "component", "size", F.explode("own").alias("own"))
                  .select(F.xxhash64("pivot", "own").alias("key"), "doc_id", "component", order, "size",
                          F.lit(None).cast("long").alias("most")))
    # Two texts that share nothing but what is in the pivot: at most so large together, for the percentage wanted.
    sized = (led.join(apart.drop("own"), ["doc_id", "pivot"])
             .withColumn("most", F.floor(F.col("common") * (100 + percent) / percent + 1e-6) - F.col("size")))
    linked = led.filter("doc_id = pivot").select("key", F.col("component").alias("linked"))
    sized = sized.join(linked, "key")
    bounds = sized.groupBy("key").agg(
        F.min("size").alias("least"), F.max(F.when(F.col("component") != F.col("linked"), F.col("most"))).alias("short"))
    by_size = (sized.join(bounds, "key")
               .filter(F.when(F.col("component") != F.col("linked"), F.col("most") >= F.col("least")).otherwise(False)
                       | (F.col("size") <= F.col("short")))
               .select("key", "doc_id", "component", order, "size", "most"))
    return stored(_in_several(by_shingle.unionAll(by_size)), "parts")


def _unconnected(members: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a group but no component, and may be similar by their sizes and sketches.

    A group's largest component is never paired with itself.
    """
    sizes = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"))
    rows = (members.join(largest.select("key", F.col("top.component").alias("largest")), "key")
            .join(signatures.select("doc_id", "sketch"), "doc_id"))
    rest = rows.filter("component != largest").select(
        "key", F.col("doc_id").alias("a"), F.col("component").alias("of"), F.col("sketch").alias("sketch_a"),
        F.col("size").alias("size_a"), F.col("most").alias("most_a"))
    new = (F.col("component") != F.col("of")) & ((F.col("component") == F.col("largest")) | (F.col("doc_id") < F.col("a")))
    fits = F.col("most").isNull() | ((F.col("size") <= F.col("most_a")) & (F.col("size_a") <= F.col("most")))
    both = rest["key"] == rows["key"]
    return (rest.join(rows, both & new & fits & (_differing_bits("sketch_a", "sketch") <= most_bits(percent)))
            .select("a", F.col("doc_id").alias("b")).distinct())


def without_near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents with the smallest doc_id of each group, with all their columns."""
    kept = near_duplicates(docs, percent).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"))
