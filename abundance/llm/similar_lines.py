"""Removing lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are compared in normal form: lower case, letters and digits only, single
blanks.  Two lines are near copies if they differ in at most a fifth of the longer
one's words, by edit distance.  Of each connected group of lines one occurrence
stays, the first by document key and position.

An edit changes two pairs of neighbouring words at most, and these lie side by
side.  All pairs of words have one fixed order.  A line's keys are its first pairs,
so many that no near copy can lack them all.  Of two near copies, the one whose
keys end earlier has a key that the other one has too, so they always meet.  Pairs
that are rare in the corpus come first, so few other lines meet.

Lines without letters and digits are never removed.  Null texts stay null.  Rows
with the same key and text are one document and keep the same lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from abundance.llm.groups import connected_groups
from abundance.llm.tables import read_table, row_identity, ship, stored
from abundance.llm.words import mix, slices, text_bytes, word_hashes

#: One word in so many may differ.
WORDS_PER_EDIT = 5
#: Classes of pairs whose occurrences are counted, and of lines whose words are wanted.
BUCKETS = 1 << 22
#: Parts in which the counts are added up.
BLOCKS = 64
#: Numbers of 64 bits that describe a line's words.
PARITIES = [f"bits{i}" for i in range(4)]
#: Different lines whose pairs are sorted together, and the bits of a pair.
LINE_BITS = 20
PAIR_BITS = 64 - LINE_BITS
_REPEAT = np.uint64(1 << 63)
_PLAIN = np.array([c if c > 127 or c == 10 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


def max_edits(words: Column) -> Column:
    """Edits that near copies may differ in, by the length of the longer one."""
    return F.floor(words / WORDS_PER_EDIT)


def normal_form(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with blanks for all but letters, digits and line breaks; null texts are empty."""
    body, starts = text_bytes(pc.replace_substring_regex(pc.fill_null(texts, ""), r"[^\x00-\x7F\p{L}\p{N}]+", " "))
    return pc.utf8_lower(pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(starts), pa.py_buffer(_PLAIN[body])))


class Lines:
    """The lines of some texts that have words, and the hashes of their words.

    ``row`` and ``position`` tell where a line stands, ``starts`` where its words
    begin (one more number than lines), ``node`` is equal for equal lines.
    """

    def __init__(self, texts: pa.Array) -> None:
        split = pc.split_pattern(normal_form(texts), "\n")
        offsets = split.offsets.to_numpy().astype(np.int64)
        self.lines = split.flatten()
        self.hashes, counts = word_hashes(self.lines)
        full = np.flatnonzero(np.diff(counts))
        self.starts = np.r_[counts[full], len(self.hashes)]
        self.length = np.diff(self.starts)
        self.row = np.searchsorted(offsets - offsets[0], full, "right") - 1
        self.position = full - (offsets - offsets[0])[self.row]
        place = np.arange(len(self.hashes)) - np.repeat(self.starts[:-1], self.length)
        self.node = mix(self.reduced(np.add, mix(self.hashes + mix(place.astype(np.uint64) + np.uint64(1)))))

    def reduced(self, how: np.ufunc, values: np.ndarray) -> np.ndarray:
        return how.reduceat(values, self.starts[:-1]) if len(self.length) else values[:0]

    def parities(self) -> list[np.ndarray]:
        """Bits that tell whether the number of words of each of 256 classes is odd.

        An edit changes two of them at most.
        """
        bit, part = np.uint64(1) << (self.hashes & np.uint64(63)), self.hashes >> np.uint64(6) & np.uint64(len(PARITIES) - 1)
        return [self.reduced(np.bitwise_xor, np.where(part == np.uint64(i), bit, np.uint64(0))) for i in range(len(PARITIES))]

    def pairs(self) -> np.ndarray:
        """Hashes of each word and the next one, the last word of a line included."""
        return mix(self.hashes * np.uint64(3) + np.r_[self.hashes[1:], np.zeros(min(len(self.hashes), 1), np.uint64)])


def pair_ranks(docs: DataFrame, text: str) -> np.ndarray:
    """How common each class of pairs is in the corpus, from 0 to 127.

    A task counts a class up to 255, so its counts take as many bytes as there are classes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in slices(batch.column(0)):
                counts += np.bincount((Lines(texts).pairs() & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
        if counts.any():
            parts = np.minimum(counts, 255).astype(np.uint8).reshape(BLOCKS, -1)
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([p.tobytes() for p in parts])],
                                             ["block", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.uint8).astype(np.int64) for c in parts.column("counts"))
        ranks = np.minimum(4 * np.log2(total + 1), 127).astype(np.uint8)
        return pa.table({"block": parts.column("block")[:1], "ranks": [ranks.tobytes()]})

    found = docs.select(text).mapInArrow(count, "block int, counts binary").groupBy("block").applyInArrow(
        add, "block int, ranks binary")
    ranks = np.zeros((BLOCKS, BUCKETS // BLOCKS), np.uint8)
    for block, values in found.collect():
        ranks[block] = np.frombuffer(values, np.uint8)
    return ranks.reshape(-1)


def pair_keys(lines: Lines, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all different lines, and the line (``node``) of each.  ``ranks`` (``pair_ranks``) orders them.

    Take a line of ``n`` words and a near copy that is ``d`` words longer, so at
    least ``d`` of its ``e`` edits insert a word.  These spoil one pair each, others
    two neighbouring ones.  If ``c`` edits at least are needed to spoil the first
    ``k`` pairs, one of them is left when ``c > n / 5`` and ``k + 3 c > n``.

    Repeated pairs count as often as they occur.  They come after all others, and
    only lines with few different pairs need them.
    """
    _, chosen = np.unique(lines.node, return_index=True)
    chosen = np.sort(chosen[lines.length[chosen] >= WORDS_PER_EDIT - 1])
    pairs = lines.pairs()
    rank = ranks[(pairs & np.uint64(BUCKETS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(PAIR_BITS - 7)
    pairs = rank | pairs >> np.uint64(LINE_BITS + 7)
    parts = [_keys_of(lines, pairs, chosen[i:i + (1 << LINE_BITS)]) for i in range(0, max(len(chosen), 1), 1 << LINE_BITS)]
    return np.concatenate([keys for keys, _ in parts]), np.concatenate([nodes for _, nodes in parts])


def _keys_of(lines: Lines, pairs: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the ``chosen`` lines; ``pairs`` has the pair that begins with each word."""
    n = lines.length[chosen]
    line = np.repeat(np.arange(len(chosen)), n - 1)
    at = np.arange(len(line)) + np.repeat(lines.starts[chosen] - np.cumsum(n - 1) + n - 1, n - 1)
    pair = pairs[at]
    order = np.argsort(line.astype(np.uint64) << np.uint64(PAIR_BITS) | pair)
    at, pair = at[order], pair[order]  # lines stay in order
    again = np.r_[False, (pair[1:] == pair[:-1]) & (line[1:] == line[:-1])] if len(pair) else np.zeros(0, bool)

    first = np.flatnonzero(~again)
    begins = np.searchsorted(line[first], np.arange(len(n) + 1))
    taken, short = _pairs_needed(at[first], begins, n, len(lines.hashes))
    place = np.arange(len(first)) - begins[line[first]]
    use = first[place < taken[line[first]]]
    keys, owners = [pair[use]], [line[use]]

    later = np.flatnonzero(again & short[line])
    if len(later):
        run = np.maximum.accumulate(np.where(again, 0, np.arange(len(again))))
        number = (later - run[later]).astype(np.uint64)
        repeat, of = mix(pair[later] + mix(number)) | _REPEAT, line[later]
        order = np.lexsort((repeat, of))
        repeat, of = repeat[order], of[order]
        lacking = np.maximum(2 * (n // WORDS_PER_EDIT), n - 3 * (n // WORDS_PER_EDIT + 1))
        use = np.arange(len(of)) - np.searchsorted(of, of) < (lacking + 1 - taken)[of]
        keys.append(repeat[use])
        owners.append(of[use])
    return np.concatenate(keys), lines.node[chosen][np.concatenate(owners)]


def _pairs_needed(at: np.ndarray, begins: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of its pairs each line needs, and whether even all are too few.

    ``at`` has the places of the pairs, in order.  A run of neighbouring pairs takes
    half as many edits, rounded up; so a new pair takes one more edit if it joins
    runs of even length (or none).  All lines go on together, pair by pair.
    """
    ending, starting = np.zeros(size + 2, np.int64), np.zeros(size + 2, np.int64)  # lengths of runs, by place + 1
    edits, taken, short = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64), np.zeros(len(n), bool)
    active, k = np.arange(len(n)), 0
    while len(active):
        p = at[begins[active] + k] + 1
        before, after = ending[p - 1], starting[p + 1]
        ending[p + after] = starting[p - before] = before + after + 1
        edits[active] += (before | after) & 1 == 0
        k += 1
        c, words = edits[active], n[active]
        enough = (c > words // WORDS_PER_EDIT) & (k + 3 * c > words)
        last = begins[active] + k == begins[active + 1]
        taken[active[enough | last]] = k
        short[active[last & ~enough]] = True
        active = active[~(enough | last)]
    return taken, short


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def text_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``_key``, ``_text``, ``position``, ``node``, ``length`` and parities of each line that has words."""
    found = docs.select(*row_identity(key, text), F.col(text).alias("text"))
    names = ["_key", "_text", "position", "node", "length", *PARITIES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                lines = Lines(texts)
                rows = pa.array(lines.row + at)
                yield pa.RecordBatch.from_arrays([
                    batch.column("_key").take(rows), batch.column("_text").take(rows),
                    pa.array(lines.position.astype(np.int32)), _signed(lines.node),
                    pa.array(lines.length.astype(np.int32)), *map(_signed, lines.parities())], names)
                at += len(texts)

    made = StructType.fromDDL("position int, node long, length int, " + ", ".join(f"{p} long" for p in PARITIES))
    return found.mapInArrow(run, StructType([*found.drop("text").schema, *made]))


def line_keys(docs: DataFrame, text: str) -> DataFrame:
    """The keys (``at``) of each line (``node``)."""
    ranks = docs.sparkSession.sparkContext.broadcast(pair_ranks(docs, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                keys, nodes = pair_keys(Lines(texts), ranks.value)
                yield pa.RecordBatch.from_arrays([_signed(keys), _signed(nodes)], ["at", "node"])

    return docs.select(text).mapInArrow(run, "at long, node long")


def word_signs(hashes: np.ndarray) -> np.ndarray:
    """One character of four bytes for each word, so that edits of words are edits of characters.

    Two different words have the same character with a chance of one in a million.
    """
    sign = (hashes >> np.uint64(40)) % np.uint64(0x100000) + np.uint64(0x10000)
    shifts, marks = np.array([18, 12, 6, 0], np.uint64), np.array([0xF0, 0x80, 0x80, 0x80], np.uint64)
    return (sign[:, None] >> shifts & np.uint64(0x3F) | marks).astype(np.uint8)


def word_bags(hashes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One number for each word of each line; a word that comes again in its line has another number."""
    line = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((hashes, line))  # lines stay in order
    hashes = hashes[order]
    fresh = np.r_[True, (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])][:len(hashes)]
    place = np.arange(len(hashes))
    number = place - np.maximum.accumulate(np.where(fresh, place, 0))
    values = mix(hashes + mix(number.astype(np.uint64))).astype(np.uint16).view(np.int16)
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), pa.array(values))


def signed_lines(docs: DataFrame, text: str, nodes: DataFrame) -> DataFrame:
    """``node``, ``signs`` (``word_signs``) and ``bag`` (``word_bags``) of the lines in ``nodes``, and of a few others.

    A bitmap of fixed size drops most other lines before anything is moved.
    """
    bucket = F.col("node").bitwiseAND(F.lit(BUCKETS - 1)).cast("int").alias("bucket")
    wanted = np.zeros(BUCKETS, bool)
    wanted[nodes.select(bucket).distinct().toArrow().column(0).to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for texts in slices(batch.column(0)):
                lines = Lines(texts)
                _, chosen = np.unique(lines.node, return_index=True)
                chosen = chosen[flags[(lines.node[chosen] & np.uint64(BUCKETS - 1)).astype(np.int64)]]
                keep = np.zeros(len(lines.length), bool)
                keep[chosen] = True
                hashes = lines.hashes[np.repeat(keep, lines.length)]
                signs = word_signs(hashes)
                ends = np.r_[0, 4 * np.cumsum(lines.length[keep])].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    _signed(lines.node[keep]),
                    pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(signs.tobytes())),
                    word_bags(hashes, lines.length[keep])], ["node", "signs", "bag"])

    return docs.select(text).mapInArrow(run, "node long, signs string, bag array<smallint>").groupBy("node").agg(
        F.first("signs").alias("signs"), F.first("bag").alias("bag"))


def _verified(pairs: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The pairs (a, b) of lines that are near copies."""
    pairs = stored(pairs, "pairs")
    if pairs.isEmpty():
        return pairs
    signs = stored(signed_lines(docs, text, pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()), "signs")

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        x, y = (signs.select(F.col("node").alias(n), F.col(column).alias(t)) for n, t in (("a", "x"), ("b", "y")))
        return pairs.join(x, "a").join(y, "b")

    # An edit takes or adds one word at most.  Bags of words tell that much sooner than the distance.
    lost = F.size(F.array_except("x", "y"))
    near = with_both(pairs, "bag").where(
        F.greatest(lost, lost + F.size("y") - F.size("x")) <= max_edits(F.greatest(F.size("x"), F.size("y")))).select("a", "b")
    most = max_edits(F.greatest(F.length("x"), F.length("y"))).cast("int")
    return with_both(near, "signs").withColumn("most", most).where("levenshtein(x, y, most) >= 0").select("a", "b")


def _possible_pairs(pairs: DataFrame, facts: DataFrame, possible: Column) -> DataFrame:
    """The distinct pairs (a, b) whose ``facts`` make a link possible."""
    x, y = facts.alias("a"), facts.alias("b")
    return pairs.distinct().alias("p").join(x, F.col("p.a") == F.col("a.node")).join(
        y, F.col("p.b") == F.col("b.node")).where(possible).select("p.a", "p.b")


def line_groups(entries: DataFrame, facts: DataFrame, possible: Column,
                   verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected groups (see ``connected_groups``) of nodes that share a key and pass a check.

    ``entries`` has the keys (``at``) of each ``node``, repeated rows included, and
    ``facts`` one row for each node.  ``possible`` is a quick condition on the facts
    of ``a`` and ``b``; ``verify`` keeps the pairs (a, b) that are linked indeed.

    Comparing all nodes of a key takes the square of their number.  So each node
    is first compared with the smallest node of the key only, which joins most of a
    large group.  Then nodes are compared pair by pair where a key still has more
    than one group.  No link between two groups is missed.

    The entries are moved once.  Each key's nodes are then read in order, so keys
    with a single node go before anything is stored.
    """
    key = Window.partitionBy("at")
    ordered = key.orderBy("node")
    distinct = entries.select("at", "node", F.lag("node").over(ordered).alias("before")).where("before IS NULL OR before != node")
    met = stored(distinct.select(
        "at", "node", F.first("node").over(ordered).alias("pivot"), F.count("*").over(key).alias("nodes"),
    ).where("nodes > 2 OR node != pivot"), "keys")
    pairs = met.where("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    links = stored(verify(_possible_pairs(pairs, facts, possible)), "links")
    found = connected_groups(links)

    named = met.where("nodes > 2").select("at", "node").join(found, "node", "left").join(facts, "node").withColumn(
        "group", F.coalesce("group", "node"))
    divided = named.select("*", F.min("group").over(key).alias("low"), F.max("group").over(key).alias("high")).where("low != high")
    a, b = divided.alias("a"), divided.alias("b")
    apart = (F.col("a.node") < F.col("b.node")) & (F.col("a.group") != F.col("b.group"))
    more = a.join(b, (F.col("a.at") == F.col("b.at")) & apart & possible).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    more = stored(verify(more), "links")
    return found if more.isEmpty() else connected_groups(links.union(more))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``_key``, ``_text`` and ``removed``, the positions of lines to remove, for each document with any."""
    ship(docs.sparkSession)
    seen = stored(text_lines(docs, key, text), "lines")
    distinct = stored(seen.groupBy("node").agg(
        F.min(F.struct("_key", "_text", "position")).alias("first"), F.count("*").alias("times"),
        *[F.first(c).alias(c) for c in ("length", *PARITIES)]), "lines")

    most = max_edits(F.greatest("a.length", "b.length"))
    differ = sum((F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in PARITIES), F.lit(0))
    possible = (F.abs(F.col("a.length") - F.col("b.length")) <= most) & (differ <= 2 * most)

    groups = line_groups(line_keys(docs, text), distinct.select("node", "length", *PARITIES), possible,
                            lambda pairs: _verified(pairs, docs, text))
    named = distinct.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    kept = named.groupBy("group").agg(F.min("first").alias("kept"), F.sum("times").alias("times")).where("times > 1")
    repeated = named.select("node", "group").join(kept, "group").select("node", "kept")
    return seen.join(repeated, "node").where(F.struct("_key", "_text", "position") != F.col("kept")).groupBy(
        "_key", "_text").agg(F.collect_list("position").alias("removed"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; ``removed_lines`` counts them."""
    removed = repeated_lines(docs, key, text).withColumnRenamed("removed", "_removed")
    joined = docs.join(removed, docs[key].eqNullSafe(removed["_key"]) & (F.xxhash64(docs[text]) == removed["_text"]), "left")
    lines = F.split(docs[text], "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed"))
    rest = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return joined.select(
        *[F.when(F.col("_removed").isNull(), docs[c]).otherwise(rest).alias(c) if c == text else docs[c]
          for c in docs.columns if c != "removed_lines"],
        F.coalesce(F.size("_removed"), F.lit(0)).alias("removed_lines"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without repeated lines; those with nothing else left go."""
    cleaned = remove_repeated_lines(docs)
    return cleaned.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[\p{L}\p{N}]")).select(*docs.columns)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without repeated lines."""
    return remove_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")
