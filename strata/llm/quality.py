"""Quality by weak supervision: rules vote or abstain and a model weighs their votes.

No rule decides alone. Expectation-maximisation estimates, from how the votes of all documents
agree, how often each rule votes each way on good and on bad documents; the posterior
probability of being good then decides. Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import unused_name, written_table

REPEAT_WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED = 0.3
ROUNDS = 20
RULES = 7

WHITE = r"[\x09-\x0D\x20]"
GOOD, NONE, BAD = 1, 0, -1


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in windows that occur twice or more in the array of words."""
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(placed, lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"])
                                                | (F.get(s, i + 1)["h"] == x["h"])))
        places = F.array_sort(F.transform(twice, lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda seen, i: F.struct(
            (seen["n"] + i + window - F.greatest(seen["end"], i)).alias("n"), (i + window).alias("end")),
            lambda seen: seen["n"])

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - window),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(bind(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))))


def count_of(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def measures(text: str) -> Column:
    """What the rules look at, as a struct of longs. A null text has no words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, WHITE + "+"), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x09-\x0D\x20]"))

    def of_words(w: Column) -> list[Column]:
        return [F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
                repeated_words(w).alias("n_repeat_words"), F.size(F.array_distinct(w)).alias("n_distinct")]

    def of_lines(ls: Column) -> list[Column]:
        return [F.size(ls).alias("n_lines"), (F.size(ls) - F.size(F.array_distinct(ls))).alias("n_dup_lines")]

    def longs(names: list[str], found: Column) -> list[Column]:
        return [found[n].cast("long").alias(n) for n in names]

    by_words = bind(words, lambda w: F.struct(*of_words(w)))
    by_lines = bind(lines, lambda ls: F.struct(*of_lines(ls)))
    marks = F.struct(count_of(whole, r"#*$%&|<>").alias("n_symbols"), count_of(whole, r"\p{Lu}").alias("n_capitals"),
                     count_of(whole, "!?").alias("n_marks"))
    return bind(F.struct(by_words.alias("w"), by_lines.alias("l"), marks.alias("m")), lambda a: F.struct(
        *longs(["n_words", "word_chars", "n_repeat_words", "n_distinct"], a["w"]),
        *longs(["n_lines", "n_dup_lines"], a["l"]), *longs(["n_symbols", "n_capitals", "n_marks"], a["m"])))


def vote(bad: Column, good: Column) -> Column:
    return F.when(bad, F.lit(BAD)).when(good, F.lit(GOOD)).otherwise(F.lit(NONE))


def rule_votes(m: Column) -> dict[str, Column]:
    """The votes of all rules on one document's measures."""
    words, lines, letters = (F.greatest(m[c], F.lit(1)) for c in ("n_words", "n_lines", "word_chars"))
    length = m["word_chars"] / words
    return {
        "symbols": vote(m["n_symbols"] > 0.1 * words, m["n_symbols"] <= 0.01 * words),
        "repeats": vote(m["n_repeat_words"] > 0.2 * words, m["n_repeat_words"] <= 0.02 * words),
        "word_length": vote((length < 3) | (length > 9), length.between(4, 7)),
        "capitals": vote(m["n_capitals"] > 0.3 * letters, m["n_capitals"] < 0.1 * letters),
        "marks": vote(m["n_marks"] > 0.3 * words, m["n_marks"] < 0.1 * words),
        "lines": vote(m["n_dup_lines"] > 0.3 * lines, m["n_dup_lines"] == 0),
        "variety": vote((m["n_words"] >= 50) & (m["n_distinct"] < 0.05 * words), m["n_distinct"] > 0.3 * words),
    }


def sum_of(values: Column, term: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + term(v))


def chance_of_good(ballot: Column, model: Column) -> Column:
    """Posterior probability of a good document. ``ballot`` holds the cell of each rule's vote in the model."""
    odds = F.log(model["prior"] / (1 - model["prior"])) + sum_of(
        ballot, lambda cell: F.log(F.get(model["if_good"], cell) / F.get(model["if_bad"], cell)))
    return 1 / (1 + F.exp(-odds))


def ballot(votes: dict[str, Column]) -> Column:
    """The votes as cell numbers: three cells for each rule, for bad, no and good votes."""
    return F.array(*[F.lit(3 * i + 1) + v for i, v in enumerate(votes.values())])


def fit_rules(ballots: DataFrame, rules: int, rounds: int = ROUNDS) -> Column:
    """Expectation-maximisation over all rows of ``ballots(ballot)``, as a constant column.

    Null ballots are left out. The rows are first counted by ballot. There are at most 3 to the number of rules, so all
    rounds fit into one expression, whatever the size of the corpus. The start takes a bad
    vote to be rare for good documents; one added vote in each cell keeps chances above zero. An empty table keeps
    the start values.
    """
    counts = ballots.groupBy("ballot").agg(F.count(F.lit(1)).cast("double").alias("n"))
    start = F.struct(F.lit(0.7).alias("prior"), F.array(*map(F.lit, [0.005, 0.195, 0.8] * rules)).alias("if_good"),
                     F.array(*map(F.lit, [0.3, 0.2, 0.5] * rules)).alias("if_bad"))

    def next_model(seen: Column, model: Column) -> Column:
        weighed = F.transform(seen, lambda s: F.struct(
            s["ballot"].alias("ballot"), (s["n"] * chance_of_good(s["ballot"], model)).alias("good"), s["n"].alias("n")))

        def estimate(w: Column) -> Column:
            cells = F.sequence(F.lit(0), F.lit(3 * rules - 1))
            good, total = sum_of(w, lambda s: s["good"]), sum_of(w, lambda s: s["n"])

            def share(part: Callable[[Column], Column], all_of_it: Column) -> Column:
                return F.transform(cells, lambda cell: (sum_of(F.filter(
                    w, lambda s: F.array_contains(s["ballot"], cell)), part) + 1) / (all_of_it + 3))

            return bind(F.struct(good.alias("good"), total.alias("total")), lambda t: F.struct(
                ((t["good"] + 1) / (t["total"] + 2)).alias("prior"),
                share(lambda s: s["good"], t["good"]).alias("if_good"),
                share(lambda s: s["n"] - s["good"], t["total"] - t["good"]).alias("if_bad")))

        return bind(weighed, estimate)

    listed = F.filter(F.collect_list(F.struct("ballot", "n")), lambda s: s["ballot"].isNotNull())
    fitted = counts.agg(listed.alias("seen")).select(F.when(
        F.size("seen") == 0, start).otherwise(F.aggregate(
            F.sequence(F.lit(1), F.lit(rounds)), start, lambda model, _: next_model(F.col("seen"), model))).alias("model"))
    model = fitted.first()["model"]
    return F.struct(F.lit(model["prior"]).alias("prior"), *[
        F.array(*map(F.lit, model[side])).alias(side) for side in ("if_good", "if_bad")])


def fails(m: Column, fewest_words: int = FEWEST_WORDS, most_repeated: float = MOST_REPEATED) -> Column:
    """Texts with too few words or too great a share of repeated words, which no vote can save."""
    return (m["n_words"] < fewest_words) | (m["n_repeat_words"] * 100 > m["n_words"] * round(100 * most_repeated))


def votes_to_learn(m: Column) -> Column:
    """A document's ballot; null if it fails anyway, as the model learns from the others."""
    return F.when(~fails(m), ballot(rule_votes(m)))


def verdict(m: Column, model: Column) -> Column:
    """A struct of ``base_failed``, ``probability`` and ``kept``."""
    chance = chance_of_good(ballot(rule_votes(m)), model)
    return F.struct(fails(m).alias("base_failed"), chance.alias("probability"), (~fails(m) & (chance >= 0.5)).alias("kept"))


def judged(docs: DataFrame, measured: str, column: str) -> DataFrame:
    """Add ``column``, the ``verdict`` on the measures in ``measured``, with a model fitted to all rows."""
    model = fit_rules(docs.select(votes_to_learn(F.col(measured)).alias("ballot")), RULES)
    return docs.withColumn(column, verdict(F.col(measured), model))


def good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that the rules reject; all columns stay as they are.

    Null, empty and very short texts go. Repeated rows are judged alike. An empty table stays empty.
    The rows are written once with their measures, so that each text is measured once.
    """
    measured = unused_name(docs, "measured")
    written = written_table(docs.withColumn(measured, measures(text)))
    judgement = unused_name(written, "judgement")
    return judged(written, measured, judgement).where(F.col(judgement)["kept"]).drop(measured, judgement)
