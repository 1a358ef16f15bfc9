"""Removing passages that occur again, byte for byte, with suffix arrays.

Whether a string of the wanted length has occurred before is decided among
strings that share an anchor, the smallest hash of the shorter strings inside
it. Equal strings have equal anchors, so a text is cut into pieces, each the
strings around one anchor, and only pieces whose anchor occurs elsewhere can
repeat anything. Of equal pieces all but the first are repeated from end to
end. The different pieces around one anchor are put into suffix arrays, a few
megabytes at a time. Two-stage sorting compares only the suffixes that are
smaller than their successors; the others are induced by scanning the buckets
of first bytes. Neighbours with a long enough common prefix hold the same
string, and all but the earliest are repetitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.corpus import read_table, stored
from farebox.llm.shingles import in_parts, mix

LEAST_BYTES = 100
#: Bytes of all pieces that are sorted at once.
SORTED_BYTES = 2_000_000
#: An anchor with more different pieces is too common for one task; the strings around it are compared one by one.
MOST_PIECES = 2_000

#: Texts are hashed in blocks of this size, so that a position fits into the low bits of a hash.
_BLOCK, _PLACE = 60_000, np.uint64(0xFFFF)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9FB21C651E98DF25))
_STEP = 0xD1342543DE82EF95


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every string of ``size`` bytes (a power of two), at its start."""
    h, n = _CODES[data], 1
    while n < size:
        h = h[:-n] * np.uint64(pow(_STEP, n, 1 << 64)) + h[n:]
        n *= 2
    return mix(h)


def least_of_each(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbours, at the first of them."""
    n = 1
    while 2 * n <= size:
        values = np.minimum(values[:-n], values[n:])
        n *= 2
    return np.minimum(values[:len(values) - size + n], values[size - n:]) if size > n else values


class Pieces:
    """The strings of ``least`` bytes in a text, gathered in pieces by their anchor."""

    def __init__(self, least: int = LEAST_BYTES):
        self.least, self.anchor = least, 1 << (max(least // 2, 1).bit_length() - 1)
        #: Where shorter strings begin that cover one of ``least`` bytes.
        self.cover = [*range(0, least - self.anchor, self.anchor), least - self.anchor]

    def cut(self, texts: Sequence[bytes]) -> pd.DataFrame:
        """All pieces: text (its number), start, strings (how many begin in it), key (of the anchor) and content."""
        found = [pd.DataFrame({"text": np.zeros(0, int), "start": np.zeros(0, int), "strings": np.zeros(0, int),
                               "key": np.zeros(0, np.uint64), "content": np.zeros(0, np.uint64)})]
        for data, owner, start, part in self._blocks(texts):
            h = string_hashes(data, self.anchor)
            placed = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64)  # of equal hashes, the leftmost is the smallest
            anchor = (least_of_each(placed, self.least - self.anchor + 1) & _PLACE).astype(np.int64)
            whole = np.flatnonzero(part[:len(anchor)] == part[self.least - 1:])  # strings that do not leave their text
            cuts = np.flatnonzero(np.diff(anchor[whole])) + 1
            begin, end = whole[np.r_[0, cuts]], whole[np.r_[cuts - 1, len(whole) - 1]]
            found.append(pd.DataFrame({"text": owner[part[begin]], "start": begin + start[part[begin]],
                                       "strings": end - begin + 1, "key": h[anchor[begin]], "content": self._hash(h, begin, end)}))
        return pd.concat(found, ignore_index=True)

    def strings(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes of every string of ``least`` bytes."""
        h = string_hashes(np.frombuffer(text, np.uint8), self.anchor)
        begin = np.arange(len(text) - self.least + 1)
        return self._hash(h, begin), self._hash(h ^ _CODES[0], begin)

    def _blocks(self, texts: Sequence[bytes]):
        """Texts, and parts of long ones, put together: bytes, each part's text and shift, each byte's part."""
        step, parts, size = _BLOCK - self.least, [], 0
        for i, text in enumerate(texts):
            for start in range(0, len(text) - self.least + 1, step):
                part = text[start:start + step + self.least - 1]
                if size + len(part) > _BLOCK:
                    yield self._joined(parts)
                    parts, size = [], 0
                parts.append((i, start - size, part))
                size += len(part)
        if parts:
            yield self._joined(parts)

    @staticmethod
    def _joined(parts):
        owner, shift, texts = zip(*parts)
        return (np.frombuffer(b"".join(texts), np.uint8), np.array(owner), np.array(shift),
                np.repeat(np.arange(len(texts)), [len(t) for t in texts]))

    def _hash(self, h: np.ndarray, *begins: np.ndarray) -> np.ndarray:
        """A hash of all strings of ``least`` bytes that begin at the given places, taken together."""
        out = np.zeros(len(begins[0]), np.uint64)
        for begin in begins:
            for step in self.cover:
                out = mix(out * np.uint64(31) + h[begin + step])
        return out


def sorted_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Where the suffixes of ``data`` begin, in order of their first ``depth`` bytes at least.

    Suffixes smaller than their successors are sorted directly. Then the
    buckets of first bytes are scanned from the smallest on: whatever comes
    before a suffix in the text, and is greater than it, is next in its bucket.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    changes = np.flatnonzero(data[1:] != data[:-1])  # the last byte of every run but the last
    run = np.searchsorted(changes, np.arange(n))
    rising = np.append(data[changes + 1] > data[changes], False)[run]
    small = np.flatnonzero(rising)
    strings = np.lib.stride_tricks.sliding_window_view(padded, depth)[small].view(f"S{depth}").ravel()
    small = small[np.argsort(strings, kind="stable")]
    ends = np.searchsorted(data[small], np.arange(257))

    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    buckets[data[n - 1]].append(np.array([n - 1]))  # the empty suffix is the smallest of all
    out = []
    for byte in range(256):
        scanned = buckets[byte]
        for greater in scanned:  # grows while a run of this byte goes on to the left
            before = greater[greater > 0] - 1
            before = before[data[before] == byte]
            if len(before):
                scanned.append(before)
        whole = np.concatenate([*scanned, small[ends[byte]:ends[byte + 1]]])
        out.append(whole)
        before = whole[whole > 0] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        firsts = np.flatnonzero(np.diff(data[before], prepend=-1)) if len(before) else before
        for group in np.split(before, firsts[1:]) if len(before) else ():
            buckets[data[group[0]]].append(group)
    return np.concatenate(out)


def common_prefixes(data: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in order, counted up to ``most``; 0 for the first."""
    words, n = np.concatenate([data, np.zeros(most + 8, np.uint8)]).astype(np.uint64), 1
    while n < 8:  # eight bytes from each place on, as one number
        words = (words[:-n] << np.uint64(8 * n)) | words[n:]
        n *= 2
    shared = np.full(len(suffixes), most)
    shared[:1] = 0
    open_ = np.arange(1, len(suffixes))
    for done in range(0, most, 8):
        differ = words[suffixes[open_] + done] ^ words[suffixes[open_ - 1] + done]
        ended = differ != 0
        leading = 8 - np.searchsorted(np.uint64(256) ** np.arange(8, dtype=np.uint64), differ[ended], side="right")
        shared[open_[ended]] = np.minimum(done + leading, most)
        open_ = open_[~ended]
    return shared


def repeated_in(pieces: Sequence[bytes], least: int) -> list[tuple[int, int, int]]:
    """(piece, start, end) of all that is covered by strings of ``least`` bytes that begin earlier, too.

    Earlier means in a piece before, or further left in the same one.
    """
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(pieces), np.uint8)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    inside = np.arange(len(data)) + least <= (begins + sizes)[owner]
    suffixes = sorted_suffixes(data, least)
    suffixes = suffixes[inside[suffixes]]
    if not len(suffixes):
        return []
    groups = np.flatnonzero(common_prefixes(data, suffixes, least) < least)
    again = np.zeros(len(data), bool)
    again[suffixes] = True
    again[np.minimum.reduceat(suffixes, groups)] = False
    return [(int(owner[a]), int(a - begins[owner[a]]), int(b - begins[owner[a]]) + least) for a, b in _runs(np.flatnonzero(again), owner)]


def _runs(places: np.ndarray, owner: np.ndarray) -> list[tuple[int, int]]:
    """First and last of each run of neighbouring places in one piece."""
    if not len(places):
        return []
    cuts = np.flatnonzero((np.diff(places) > 1) | (np.diff(owner[places]) > 0)) + 1
    return list(zip(places[np.r_[0, cuts]], places[np.r_[cuts - 1, len(places) - 1]]))


def _cut(least: int):
    """Per text: its pieces, without those that repeat an earlier one of the same text, which are spans at once."""

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(least)
        for texts in batches:
            rows = []
            for part in in_parts(texts, 4_000_000):
                found = pieces.cut(part)
                again = found.duplicated(["text", "key", "content"]).to_numpy()
                row = [[] for _ in part]
                for some, columns in ((~again, ("start", "strings", "key", "content")), (again, ("start", "strings"))):
                    ends = np.searchsorted(found["text"].to_numpy()[some], np.arange(1, len(part)))
                    for column in columns:
                        values = found[column].to_numpy()[some]
                        values = values.view(np.int64) if column in ("key", "content") else values.astype(np.int32)
                        for own, piece in zip(row, np.split(values, ends)):
                            own.append(piece)
                rows += row
            yield pd.DataFrame(rows, columns=["start", "strings", "key", "content", "again_start", "again_strings"])

    return F.pandas_udf(cut, "start array<int>, strings array<int>, key array<long>, content array<long>, "
                             "again_start array<int>, again_strings array<int>")


def _taken(least: int):
    """The bytes of the wanted pieces, and two hashes of every string in those with a common anchor."""

    def taken(texts: pd.Series, starts: pd.Series, strings: pd.Series, common: pd.Series) -> pd.DataFrame:
        pieces, rows = Pieces(least), []
        for text, *wanted in zip(texts, starts, strings, common):
            taken, at, one, two = [], [], [], []
            for start, n, often in zip(*wanted):
                piece = text[start:start + n + least - 1]
                taken.append(b"" if often else piece)
                if often:
                    at.append(np.arange(start, start + n))
                    for hashes, found in zip((one, two), pieces.strings(piece)):
                        hashes.append(found.view(np.int64))
            rows.append([taken, *(np.concatenate(x) if x else [] for x in (at, one, two))])
        return pd.DataFrame(rows, columns=["piece", "at", "one", "two"])

    return F.pandas_udf(taken, "piece array<binary>, at array<int>, one array<long>, two array<long>")


def _sorted(least: int):
    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["doc_id", "start"]).sort_values(["doc_id", "start"])
        ids, starts = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
        found = np.array(repeated_in(rows["piece"].tolist(), least), np.int64).reshape(-1, 3)
        return pd.DataFrame({"doc_id": ids[found[:, 0]], "begin": starts[found[:, 0]] + found[:, 1],
                             "end": starts[found[:, 0]] + found[:, 2]})

    return spans


def repeated_spans(texts: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """(doc_id, begin, end) of bytes covered by strings that begin earlier, too; spans of a text may overlap.

    ``texts`` has doc_id and body (binary). Hashes of 128 bits stand for equal
    pieces; everything else is compared byte by byte.
    """
    cut = stored(texts.select("doc_id", _cut(least)("body").alias("p")).select("doc_id", "p.*"), "pieces")
    rows = (cut.select("doc_id", F.explode(F.arrays_zip("start", "strings", "key", "content")).alias("p"))
            .select("doc_id", "p.*"))
    # Only pieces whose anchor occurs in several places go on.
    met = (rows.groupBy("key").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
           .filter("n > 1").select("key", (F.col("low") != F.col("high")).alias("mixed")))
    rows = stored(rows.join(met, "key"), "pieces-met")
    first = rows.groupBy("key", "content").agg(F.min("doc_id").alias("first_id"))
    rows = stored(rows.join(first, ["key", "content"]).filter("mixed OR doc_id != first_id")
                  .select("doc_id", "start", "strings", "key", (F.col("doc_id") == F.col("first_id")).alias("first")), "pieces-placed")
    end = (F.col("start") + F.col("strings") + (least - 1)).alias("end")
    local = (cut.select("doc_id", F.explode(F.arrays_zip(F.col("again_start").alias("start"), F.col("again_strings").alias("strings"))).alias("p"))
             .select("doc_id", "p.*").select("doc_id", "start", end))
    spans = local.unionAll(rows.filter("NOT first").select("doc_id", "start", end)).toDF("doc_id", "begin", "end")

    # Of the others, each different piece is there once. They are compared by their bytes.
    different = rows.filter("first")
    often = different.groupBy("key").agg((F.count("*") > MOST_PIECES).alias("common"))
    wanted = (different.join(often, "key").groupBy("doc_id")
              .agg(F.collect_set(F.struct("start", "strings", "common", "key")).alias("w")))
    taken = stored(texts.join(wanted, "doc_id").select("doc_id", F.col("w.start").alias("start"), F.col("w.key").alias("key"),
                                                       _taken(least)("body", "w.start", "w.strings", "w.common").alias("t"))
                   .select("doc_id", "start", "key", "t.*"), "pieces-taken")
    pieces = (taken.select("doc_id", F.explode(F.arrays_zip("start", "key", "piece")).alias("p")).select("doc_id", "p.*")
              .filter(F.length("piece") > 0))
    size = pieces.agg(F.sum(F.length("piece"))).first()[0] or 0
    in_order = (pieces.select("doc_id", "start", "piece", F.pmod("key", F.lit(size // SORTED_BYTES + 1)).alias("part"))
                .groupBy("part").applyInPandas(_sorted(least), "doc_id long, begin int, end int"))

    strings = taken.select("doc_id", F.explode(F.arrays_zip("at", "one", "two")).alias("s")).select("s.one", "s.two", F.struct("doc_id", "s.at").alias("place"))
    earliest = strings.groupBy("one", "two").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).filter("n > 1")
    one_by_one = (strings.join(earliest, ["one", "two"]).filter("place != earliest")
                  .select("place.doc_id", F.col("place.at").alias("begin"), (F.col("place.at") + least).alias("end")))
    return spans.unionAll(in_order).unionAll(one_by_one)


def _kept(bodies: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for body, begin, end in zip(bodies, begins, ends):
        if begin is None or not len(begin):
            rows.append([[], [], body])
            continue
        order = np.argsort(begin, kind="stable")
        begin, end = begin[order], np.maximum.accumulate(end[order])
        gaps = np.flatnonzero(begin[1:] > end[:-1])
        begin, end = begin[np.r_[0, gaps + 1]], np.minimum(end[np.r_[gaps, len(end) - 1]], len(body))
        rows.append([begin, end, b"".join(body[a:b] for a, b in zip([0, *end], [*begin, len(body)]))])
    return pd.DataFrame(rows, columns=["begin", "end", "kept"])


def without_repeated_bytes(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """Documents without the bytes of any string of ``least`` bytes that begins earlier, too.

    Earlier means in a document with a smaller doc_id, or further left in the
    same one. Texts count as UTF-8 bytes; strings never reach over the end of
    a text, may overlap, and are judged on the input. Returns one row per
    document: doc_id, n_bytes, removed (array of begin and end, in bytes) and
    kept (the remaining bytes, which may begin or end inside a character).

    Null and empty texts have nothing to remove. Repeated rows of one document
    count once and all get its result; a doc_id must not name different texts.
    Rows without a doc_id are left out, other columns are ignored, an empty
    table gives no rows.
    """
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    spans = repeated_spans(texts, least).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("s"))
    kept = F.pandas_udf(_kept, "begin array<int>, end array<int>, kept binary")
    return (texts.join(spans, "doc_id", "left")
            .select("doc_id", F.length("body").cast("long").alias("n_bytes"), kept("body", "s.begin", "s.end").alias("k"))
            .select("doc_id", "n_bytes", F.arrays_zip("k.begin", "k.end").alias("removed"), "k.kept"))


def removals_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    kept = without_repeated_bytes(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
