"""Word counts over a corpus held as ``(path, text)`` rows.

A counted file is one whose last path segment ends in ``.txt``. Tokens are
maximal runs of non-whitespace code points, kept exactly as written (see
``strata.functions.text``). Every occurrence counts, and copies of a file
under other paths count again.

Texts are first cut at line breaks (which are whitespace, so no token is
split) and then tokenised, which bounds the memory a single huge file needs.
All counting is ``groupBy(...).count()``: Spark combines counts inside each
task before the shuffle, so a very frequent word costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import explode_tokens, folder_of, is_txt_path, token_array
from strata.operators.common import ranked, spread, top_k
from strata.session import materialize


def counted_files(corpus: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """The ``.txt`` files of a corpus, as ``(path, text)``."""
    return corpus.where(is_txt_path(F.col(path))).select(F.col(path).alias("path"),
                                                         F.col(text).alias("text"))


def tokens(files: DataFrame, keep: list[str] | None = None,
           keep_empty: bool = False) -> DataFrame:
    """One row per token occurrence: ``keep... , word``.

    The outer explodes stop the optimizer from re-evaluating each split in an
    inferred ``size > 0`` filter. They give a null word for a line without
    tokens; those rows are dropped unless ``keep_empty`` (then every file has
    at least one row, which lets per-file results include empty files).
    """
    keep = list(keep or [])
    lines = spread(files).select(*keep, F.explode_outer(F.split(F.col("text"), "\n")).alias("_line"))
    out = lines.select(*keep, explode_tokens(F.col("_line")).alias("word"))
    return out if keep_empty else out.where(F.col("word").isNotNull())


def document_word_counts(files: DataFrame) -> DataFrame:
    """``(path, word, count)``: occurrences of each word within each file."""
    return tokens(files, ["path"]).groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))


def word_counts(files: DataFrame) -> DataFrame:
    """``(word, count)`` over the whole corpus."""
    return tokens(files).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def merge_counts(*counts: DataFrame) -> DataFrame:
    """Add partial ``(word, count)`` tables into one; any split of the files adds up to the whole."""
    if not counts:
        raise ValueError("nothing to merge")
    allc = counts[0].select("word", "count")
    for c in counts[1:]:
        allc = allc.unionByName(c.select("word", "count"))
    return allc.groupBy("word").agg(F.sum("count").cast("long").alias("count"))


def folder_word_counts(files: DataFrame) -> DataFrame:
    """``(folder, word, count)`` over the files directly in each folder."""
    with_folder = files.select(folder_of(F.col("path")).alias("folder"), "text")
    return tokens(with_folder, ["folder"]).groupBy("folder", "word").agg(
        F.count(F.lit(1)).alias("count"))


def merged_folder_counts(files: DataFrame) -> DataFrame:
    """Corpus counts computed as per-folder partial tables merged by word."""
    return merge_counts(folder_word_counts(files).select("word", "count"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, word, count)``: the k most frequent words, ties to the smaller word."""
    return top_k(counts, [F.col("count").desc(), F.col("word").asc()], k).select(
        F.col("rank").cast("int"), "word", "count")


def word_checksum(counts: DataFrame) -> DataFrame:
    """``(checksum)``: sum of code-point length times count (0 for no words)."""
    return counts.agg(F.coalesce(F.sum(F.length("word").cast("long") * F.col("count")),
                                 F.lit(0).cast("long")).alias("checksum"))


def corpus_word_report(files: DataFrame, k: int = 10) -> DataFrame:
    """Top k words with the corpus checksum on every row: ``(rank, word, count, checksum)``.

    With no token at all there is one row with null rank, word and count and
    checksum 0. The corpus is tokenised once: the word counts (the
    vocabulary, far smaller than the text) are checkpointed and both the
    ranking and the checksum read them; the final window spans k + 1 rows.
    """
    counts = materialize(word_counts(files))
    top = top_words(counts, k).select("rank", "word", "count",
                                      F.lit(None).cast("long").alias("checksum"))
    check = word_checksum(counts).select(F.lit(None).cast("int").alias("rank"),
                                         F.lit(None).cast("string").alias("word"),
                                         F.lit(None).cast("long").alias("count"), "checksum")
    everything = Window.partitionBy()
    both = (top.unionByName(check)
            .withColumn("_total", F.max("checksum").over(everything))
            .withColumn("_ranked", F.count("rank").over(everything)))
    return (both.where(F.col("rank").isNotNull() | (F.col("_ranked") == 0))
            .select("rank", "word", "count", F.col("_total").alias("checksum")))


def document_checksums(files: DataFrame) -> DataFrame:
    """``(path, tokens, words, checksum)`` per counted file, empty files included.

    One pass: files without tokens keep a null-word row through the per-word
    count, so they reach the per-file aggregate without a join.
    """
    per_word = (tokens(files, ["path"], keep_empty=True)
                .groupBy("path", "word").agg(F.count(F.lit(1)).alias("count")))
    real = F.col("word").isNotNull()
    zero = F.lit(0).cast("long")
    return per_word.groupBy("path").agg(
        F.coalesce(F.sum(F.when(real, F.col("count"))), zero).cast("long").alias("tokens"),
        F.count("word").alias("words"),
        F.coalesce(F.sum(F.length("word").cast("long") * F.col("count")), zero).alias("checksum"))


def top_words_by_folder(files: DataFrame, k: int = 3) -> DataFrame:
    """``(folder, rank, word, count)``: the k most frequent words of each folder's own files."""
    counts = folder_word_counts(files)
    out = ranked(counts, ["folder"], [F.col("count").desc(), F.col("word").asc()], k)
    return out.select("folder", F.col("rank").cast("int"), "word", "count")


def keywords(files: DataFrame, k: int = 5) -> DataFrame:
    """``(path, rank, word, count, score)``: the words that set each file apart from the other files.

    The score is the word's count in the file times log(files / files with the word), so words that stand
    everywhere score 0. The best score comes first, ties go to the smaller word. Files without words
    count as files but have no row.
    """
    per_file = materialize(document_word_counts(files))
    total = files.agg(F.count(F.lit(1)).alias("files"))
    spread_over = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = spread_over.join(F.broadcast(total)).select("word", F.log(F.col("files") / F.col("holders")).alias("rarity"))
    scored = per_file.join(rarity, "word").withColumn("score", F.round(F.col("count") * F.col("rarity"), 9))
    best = ranked(scored, ["path"], [F.col("score").desc(), F.col("word")], k)
    return best.select("path", F.col("rank").cast("int").alias("rank"), "word", "count", "score")


def neighbour_pairs(files: DataFrame) -> DataFrame:
    """``(first_word, second_word)`` for every two tokens that follow each other in a file, also across lines."""
    listed = spread(files).select(token_array("text").alias("words"))
    pairs = F.greatest(F.size("words") - 1, F.lit(0))
    return listed.select(F.inline(F.arrays_zip(F.slice("words", F.lit(1), pairs).alias("first_word"),
                                               F.slice("words", F.lit(2), pairs).alias("second_word"))))


def phrases(files: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, first_word, second_word, count, score)``: word pairs far more frequent than chance.

    With n of N pairs alike, a with the same first and b with the same second word, the score is
    n * log(n * N / (a * b)). The best score comes first, ties go to the smaller words.

    A pair is never more frequent than its words, so n * log(N / n) is the most it can score. The most frequent
    pairs are scored first; of the others only those that can still reach the k-th best of them meet their words' counts.
    """
    counts = materialize(neighbour_pairs(files).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count")))
    total = F.lit(counts.agg(F.sum("count")).first()[0]).cast("long")
    firsts, seconds = (materialize(counts.groupBy(side).agg(F.sum("count").alias(name)))
                       for side, name in (("first_word", "firsts"), ("second_word", "seconds")))

    def best(pairs: DataFrame) -> DataFrame:
        chance = F.col("count") * total / (F.col("firsts").cast("double") * F.col("seconds"))
        scored = (pairs.join(firsts, "first_word").join(seconds, "second_word")
                  .withColumn("score", F.round(F.col("count") * F.log(chance), 6)))
        return top_k(scored, [F.col("score").desc(), F.col("first_word"), F.col("second_word")], k)

    frequent = counts.where(F.col("count") >= total / (1000 * k))   # at most 1000 * k pairs, as the counts add up to the total
    found, least = best(frequent).agg(F.count("score"), F.min("score")).first()
    most = F.col("count") * F.log(total / F.col("count"))
    able = counts.where(most + 1 >= least) if found == k else counts   # 1 covers any rounding
    return best(able).select("rank", "first_word", "second_word", "count", "score")
