"""Line deduplication as an exact set-similarity join: later lines that nearly repeat an earlier one go.

A line is the set of its words. Of equal lines only the first takes part. Two sets whose Jaccard similarity reaches the threshold must share
one of their first words once all sets are sorted alike, so only those prefixes are joined. Sorting
by rarity keeps the prefixes selective. Sets similar to the leader of their group are settled first.
Everything runs as built-in SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import rows_filtered_before_joins, shuffles_removed, text_key, unused_name, written_table
from strata.session import temporary_tables

SIMILARITY = 0.8
FREQUENCY_CELLS = 1 << 15
OTHER_ORDER = 0x5AA5C3965A3C69B7


def spaced(text: Column) -> Column:
    """``text`` with spaces for all other white space, so that words are split at one character."""
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return text


def words_of(line: Column) -> Column:
    """The distinct words of a line, as hashes."""
    hashes = F.transform(F.split(spaced(line), " "), lambda word: F.xxhash64(word))
    return F.array_distinct(F.array_remove(hashes, F.xxhash64(F.lit(""))))


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def cell_of(word_hash: Column) -> Column:
    return F.hash(word_hash).bitwiseAND(FREQUENCY_CELLS - 1)


def word_rarity(docs: DataFrame, text: str) -> Column:
    """How often words occur in the corpus, as an array of frequency classes by hash cell.

    The class follows the logarithm of all occurrences in a cell and stands in the top bits. The array has a fixed
    size; words that share a cell share its class, which costs time at most, as any common order is exact.
    """
    words = docs.select(F.explode(F.split(spaced(F.col(text)), " ")).alias("word"))
    counted = words.groupBy(cell_of(F.xxhash64("word")).alias("cell")).count()
    classes = dict(counted.select("cell", F.least(3 * F.log2("count"), F.lit(127)).cast("int")).collect())
    return F.split(F.lit(",".join(str(classes.get(c, 0) << 56) for c in range(FREQUENCY_CELLS))), ",").cast("array<long>")


def by_rarity(words: Column, rarity: Column) -> Column:
    """The words as numbers that sort from rare to common: the frequency class above 56 bits of hash."""
    return F.sort_array(F.transform(words, lambda h: F.get(rarity, cell_of(h)).bitwiseOR(F.shiftrightunsigned(h, 8))))


def smallest_hashes(words: Column) -> Column:
    """The first of the words under several orders, as short hashes; similar sets agree on most of them."""
    return F.array(*(F.hash(first) for first in (F.array_min(words), F.array_max(words), F.array_min(
        F.transform(words, lambda word: word.bitwiseXOR(OTHER_ORDER))))))


def parities(words: Column, counted: Callable[[Column], Column]) -> Column:
    """64 bits that tell whether an odd number of the words ``counted`` as 1, not 0, falls on each.

    The last six bits of a word's hash choose the bit.
    """
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(
        F.call_function("shiftleft", counted(word), word.bitwiseAND(63).cast("int"))))


def words_apart() -> Column:
    """In how many words ``a`` and ``b`` differ at least: each word falls on one of 128 bits."""
    return sum(F.bit_count(F.col(f"a.{bits}").bitwiseXOR(F.col(f"b.{bits}"))) for bits in ("low", "high"))


def needed_overlap(a: Column, b: Column, similarity: float) -> Column:
    """The fewest words that sets of these sizes must share."""
    return F.ceil((a + b) * F.lit(similarity / (1 + similarity)) - 1e-9)


def may_be_similar(a: Column, b: Column, similarity: float) -> Column:
    """The length filter for sets of these sizes, and the most words in which ``a`` and ``b`` may differ, by their parities."""
    return ((F.least(a, b) >= F.greatest(a, b) * similarity - 1e-9)
            & (words_apart() <= a + b - 2 * needed_overlap(a, b, similarity)))


def placed_lines(docs: DataFrame, text: str) -> DataFrame:
    """``(doc_id, doc, line, content, same)``: every line, where it stands, and a 128-bit hash that equal lines share."""
    lines = docs.select("doc_id", text_key(text, "doc_id").alias("doc"), F.posexplode(lines_of(F.col(text))).alias("line", "content"))
    return lines.withColumn("same", F.struct(F.xxhash64("content").alias("a"), F.xxhash64(F.lit(7), "content").alias("b")))


def distinct_lines(docs: DataFrame, text: str, similarity: float) -> DataFrame:
    """The distinct lines with words, by their first place: word counts, parities, rarest words and smallest hashes."""
    rarity = word_rarity(docs, text)

    def described(hashes: Column) -> Column:
        return F.get(F.transform(F.array(by_rarity(hashes, rarity)), lambda words: F.struct(
            F.size(words).alias("size"), parities(words, lambda word: F.shiftright(word, 6).bitwiseAND(1)).alias("low"),
            parities(words, lambda _: F.lit(1).cast("long")).alias("all"), prefix(words).alias("prefix"),
            smallest_hashes(hashes).alias("smallest"))), 0)

    def prefix(words: Column) -> Column:
        size = F.size(words)
        first = F.slice(words, 1, (size - F.ceil(size * F.lit(similarity) - 1e-9) + 1).cast("int"))
        return F.transform(first, lambda word: F.hash(word))

    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "doc", "line")
    lines = placed_lines(docs, text).select("same", place.alias("place"), F.explode(
        F.transform(F.array(words_of(F.col("content"))), described)).alias("words")).where(F.col("words.size") > 0)
    # Spark sorts by a long much faster than by a struct.
    return (lines.groupBy("same.a", "same.b").agg(F.min(F.struct("place", "words")).alias("first"), F.count(F.lit(1)).alias("copies"))
            .select(F.struct("a", "b").alias("same"), "copies", "first.place", "first.words.*")
            .withColumn("high", F.col("all").bitwiseXOR(F.col("low"))).drop("all"))


def numbered(firsts: DataFrame) -> DataFrame:
    """``firsts`` with an ``id`` that grows with their places."""
    order = [F.col("place.doc_id").asc_nulls_last(), "place.doc.a", "place.doc.b", "place.line"]
    return firsts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())


def candidates(met: DataFrame) -> DataFrame:
    """``(earlier, later, apart)``: the lines ``a`` and ``b`` that met, once."""
    return met.select(F.col("a.id").alias("earlier"), F.col("b.id").alias("later"), words_apart().alias("apart")).distinct()


def leader_candidates(sets: DataFrame, similarity: float) -> DataFrame:
    """Candidates: each line with the first one that has the same smallest hash.

    In a large group of similar lines this settles many of them against a few leaders, so that
    the full join need not meet every pair of the group.
    """
    keyed = sets.select(F.posexplode("smallest").alias("order", "key"), "id", "size", "low", "high")
    leaders = keyed.groupBy("order", "key").agg(F.min_by(F.struct("size", "low", "high"), "id").alias("of"), F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    return candidates(keyed.alias("b").join(leaders.where("n > 1").select("order", "key", "id", "of.*").alias("a"), ["order", "key"])
                      .where((F.col("a.id") < F.col("b.id")) & may_be_similar(F.col("a.size"), F.col("b.size"), similarity)))


def similar_candidates(sets: DataFrame, settled: DataFrame, similarity: float) -> DataFrame:
    """Candidates that pass the prefix, length and positional filters, for each later line not ``settled``.

    Both sides of the join are the same rows, so Spark shuffles them once. That is why the test for settled lines
    names both sides, as a filter on one side would make them differ.
    """
    marked = sets.join(settled.withColumn("open", F.lit(0)), "id", "left")
    known = [F.coalesce(c, F.lit(0)).alias(c) for c in ("id", "low", "high")]
    # One long in place of three columns, as these rows are the most that is shuffled: size, place in the prefix, open.
    packed = (F.shiftleft(F.coalesce("size", F.lit(0)).cast("long"), 32).bitwiseOR(F.shiftleft(F.col("at").cast("long"), 1))
              .bitwiseOR(F.col("open").cast("long")))
    index = (marked.select(*known, "size", F.coalesce("open", F.lit(1)).alias("open"), F.posexplode("prefix").alias("at", "word"))
             .select("id", "low", "high", "word", packed.alias("packed")))
    (size_a, left_a, open_a), (size_b, left_b, open_b) = map(unpacked, ("a.packed", "b.packed"))
    return candidates(index.alias("a").join(index.alias("b"), F.col("a.word") == F.col("b.word"))
                      .where((F.col("a.id") < F.col("b.id")) & (open_a + 2 * open_b >= 2) & may_be_similar(size_a, size_b, similarity)
                             & (F.least(left_a, left_b) >= needed_overlap(size_a, size_b, similarity))))


def unpacked(name: str) -> tuple[Column, Column, Column]:
    """Of a prefix word: the size of its set, how many words are left from there on, and whether the line is open."""
    packed = F.col(name)
    size, at = F.shiftright(packed, 32), F.shiftright(packed, 1).bitwiseAND((1 << 31) - 1)
    return size, size - at, packed.bitwiseAND(1)


def texts_asked(docs: DataFrame, by_doc: DataFrame, text: str) -> DataFrame:
    """``(doc, content, asked)``: the texts of the documents in ``by_doc(doc, asked)``.

    Most texts are not asked for. The condition on ``asked`` always holds; it tells Spark that a filter by ``doc`` pays.
    """
    texts = docs.select(text_key(text, "doc_id").alias("doc"), F.col(text).alias("content"))
    return texts.join(by_doc.where(F.size("asked") > 0), "doc")


def verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame, text: str, similarity: float, write: Callable[..., DataFrame]) -> DataFrame:
    """``id``: the later lines of those ``pairs`` whose words, read from the texts, are similar enough.

    One similar earlier line is enough, so the candidate that seems nearest is compared first. The others
    only matter for lines that it does not settle.
    """
    pairs = write(pairs)
    asked = pairs.select(F.explode(F.array("earlier", "later")).alias("id")).distinct().join(sets.select("id", "place"), "id")
    by_doc = write(asked.groupBy("place.doc").agg(F.collect_list(F.struct("id", "place.line")).alias("asked")))
    found = texts_asked(docs, by_doc, text).select(F.explode(F.transform(F.array(lines_of(F.col("content"))), lambda ls: F.transform(
        "asked", lambda s: F.struct(s["id"].alias("id"), words_of(F.get(ls, s["line"])).alias("words")))))
        .alias("s")).select(F.explode("s").alias("s"))
    with rows_filtered_before_joins(docs.sparkSession):
        words = write(found.select("s.*").dropDuplicates(["id"]))

    def alike(some: DataFrame) -> DataFrame:
        both = (some.join(words.select(F.col("id").alias("earlier"), F.col("words").alias("before")), "earlier")
                .join(words.select(F.col("id").alias("later"), "words"), "later"))
        shared = F.size(F.array_intersect("before", "words"))
        similar = shared >= (F.size("before") + F.size("words") - shared) * similarity - 1e-9
        return write(both.where(similar).select(F.col("later").alias("id")).distinct())

    nearest = alike(pairs.groupBy("later").agg(F.min_by("earlier", "apart").alias("earlier")))
    return nearest.union(alike(pairs.join(nearest.withColumnRenamed("id", "later"), "later", "left_anti")))


def repeated_lines(docs: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``(doc, lines)``: for each document key (``text_key(text, doc_id)``) the numbers of the lines to remove.

    A line goes when an earlier line has a Jaccard similarity of at least ``similarity`` to it, as sets of
    words. Lines are ordered by ``doc_id`` (nulls last), then by a hash of the text, then by place. Lines
    without words always stay. Rows equal in id and text count as one document.
    """
    if not 0 < similarity <= 1 or math.isnan(similarity):
        raise ValueError("similarity must lie above 0 and not above 1")
    with shuffles_removed(docs.sparkSession), temporary_tables(docs.sparkSession) as write:
        with temporary_tables(docs.sparkSession) as write_first:
            sets = write(numbered(write_first(distinct_lines(docs, text, similarity))))
        led = verified(docs, sets, leader_candidates(sets, similarity), text, similarity, write)
        rest = verified(docs, sets, similar_candidates(sets, led, similarity), text, similarity, write)
        similar = led.union(rest).withColumn("similar", F.lit(True))
        repeated = write(sets.select("id", "same", "copies", F.struct("place.doc", "place.line").alias("first")).join(similar, "id", "left")
                         .where(F.col("similar") | (F.col("copies") > 1)).drop("id", "copies"))
        lines = placed_lines(docs, text).select("same", F.struct("doc", "line").alias("place"))
        gone = lines.join(repeated, "same").where(F.col("similar") | (F.col("place") != F.col("first")))
        return written_table(gone.groupBy("place.doc").agg(F.array_sort(F.collect_set("place.line")).alias("lines")))


def without_repeated_lines(docs: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; rows and other columns stay as they are.

    A text that loses all its lines becomes empty; null texts stay null.
    """
    key, lines = unused_name(docs, "document_key"), unused_name(docs, "repeated_lines")
    gone = repeated_lines(docs, text, similarity).select(F.col("doc").alias(key), F.col("lines").alias(lines))
    rest = F.array_join(F.filter(lines_of(F.col(text)), lambda _, i: ~F.array_contains(lines, i)), "\n")
    joined = docs.withColumn(key, text_key(text, "doc_id")).join(gone, key, "left")
    return joined.withColumn(text, F.when(F.col(lines).isNull(), F.col(text)).otherwise(rest)).select(*docs.columns)
