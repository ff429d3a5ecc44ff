"""Document quality by weak supervision: rules vote, expectation-maximisation weighs them.

Each rule votes good, bad or abstains. Documents with the same votes are one row
of a small table (at most 3 to the number of rules), on which the accuracies of
the rules and the share of good documents are estimated without labels. A
document is kept if its posterior probability of being good is high enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm.columns import NOT_SPACES, SPACES, let, row_key
from tapewatch.session import cut_lineage
from tapewatch.tables import table_path

SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
KEEP_FROM = 0.5
#: The estimate ends after this many rounds, or when the share of good documents moves by less.
ROUNDS = 25
SETTLED = 1e-5
#: The rules are set so that a good document seldom fails one; the estimate may not go above this share.
FALSE_ALARMS = 0.005


def measures(text: Column) -> Column:
    """Counts that the rules look at, as a struct."""
    def length_without(pattern: str) -> Column:
        return F.char_length(F.regexp_replace(text, pattern, "")).cast("long")

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).cast("long").alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    return F.struct(
        let(F.filter(F.split(text, SPACES), lambda w: w != ""), of_words).alias("of_words"),
        let(F.filter(F.split(text, "\n"), lambda x: x.rlike(NOT_SPACES)), of_lines).alias("of_lines"),
        (F.char_length(text) - length_without(NOT_SPACES)).alias("word_chars"),
        length_without(f"[^{SYMBOLS}]+").alias("n_symbols"),
        length_without(r"[^!?]+").alias("n_shouts"))


def repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows found twice or more, first occurrences included."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def counted(hashes: Column) -> Column:
        # The place of a window is packed into the low bits of its hash, so that numbers are sorted, not rows.
        bits = F.length(F.bin(F.size(hashes)))
        packed = F.transform(hashes, lambda h, i: F.call_function("shiftleft", F.call_function("shiftright", h, bits), bits) + i)
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1

        def covered(order: Column) -> Column:
            places = F.transform(order, lambda p: p.bitwiseAND(mask).cast("int"))
            return let(places, lambda at: F.size(F.array_distinct(F.flatten(F.transform(
                F.filter(at, lambda i, k: F.coalesce(
                    (F.get(hashes, F.get(at, k - 1)) == F.get(hashes, i))
                    | (F.get(hashes, F.get(at, k + 1)) == F.get(hashes, i)), F.lit(False))),
                lambda i: F.array(i, i + 1, i + 2))))))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.sort_array(packed), covered))

    return F.when(F.size(words) < 3, 0).otherwise(let(windows, counted))


def votes() -> dict[str, Column]:
    """The rules: 1 is a vote for good, -1 for bad, 0 abstains; null never occurs."""
    def rule(bad: str, good: str) -> Column:
        return F.expr(f"case when n_words = 0 then 0 when {bad} then -1 when {good} then 1 else 0 end")

    return {
        "symbols": rule("n_symbols > 0.3 * n_words", "n_symbols < 0.1 * n_words"),
        "shouting": rule("n_shouts > 0.4 * n_words", "n_shouts < 0.1 * n_words"),
        "word_length": rule("word_chars > 15 * n_words or word_chars < 2.5 * n_words",
                            "word_chars between 3 * n_words and 10 * n_words"),
        "repetition": rule("n_repeat_words > 0.4 * n_words", "n_repeat_words < 0.2 * n_words"),
        "lines": rule("n_lines >= 10 and n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"),
    }


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = ROUNDS) -> tuple[float, list[dict[int, float]]]:
    """Weigh the rules by expectation-maximisation over vote patterns and their counts.

    The class of a document is hidden; each rule has its own share of good votes
    in either class. The start takes documents with any bad vote for bad. Returns
    the log-odds of a good document before any vote, and what each vote of each
    rule adds to them.
    """
    good = [0.001 if min(votes) < 0 else 0.999 for votes, _ in patterns]
    total = sum(n for _, n in patterns)
    prior, weights, before = 0.0, [], -1.0
    for _ in range(rounds if total else 0):
        share = min(max(sum(n * g for (_, n), g in zip(patterns, good, strict=True)) / total, 0.01), 0.99)
        prior, weights = math.log(share / (1 - share)), []
        for rule in range(len(patterns[0][0])):
            seen = {(vote, c): 1.0 for vote in (1, -1) for c in (True, False)}
            for (votes, n), g in zip(patterns, good, strict=True):
                if votes[rule]:
                    seen[votes[rule], True] += n * g
                    seen[votes[rule], False] += n * (1 - g)
            alarm = min(seen[-1, True] / (seen[1, True] + seen[-1, True]), FALSE_ALARMS)
            catch = seen[-1, False] / (seen[1, False] + seen[-1, False])
            weights.append({1: math.log((1 - alarm) / (1 - catch)), -1: math.log(alarm / catch)})
        good = [1 / (1 + math.exp(-prior - sum(w.get(v, 0.0) for w, v in zip(weights, votes, strict=True))))
                for votes, _ in patterns]
        if abs(share - before) < SETTLED:
            break
        before = share
    return prior, weights


def judge_quality(docs: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Measure and judge every document.

    ``docs`` needs doc_id and text. A null text has no words. Documents under 50
    words, or with over half of their words in repeated 3-word windows, fail the
    base rules whatever the votes say. Repeated rows are judged alike; no rows
    give no rows. Returns doc_id, row_key, the measures, base_failed, p_good and kept.
    """
    measured = docs.select("doc_id", row_key().alias("row_key"),
                           measures(F.coalesce("text", F.lit(""))).alias("m"))
    flat = measured.select("doc_id", "row_key", "m.of_words.*", "m.of_lines.*", "m.word_chars", "m.n_symbols", "m.n_shouts")
    rules = votes()
    voted = cut_lineage(flat.withColumns({f"vote_{r}": v for r, v in rules.items()}))
    names = [f"vote_{r}" for r in rules]
    # At most three votes for each rule: a few thousand patterns, however many documents.
    patterns = [(tuple(r[:-1]), r[-1]) for r in voted.groupBy(*names).count().collect()]
    prior, weights = estimate(patterns)
    odds = F.lit(prior)
    for name, weight in zip(names, weights, strict=False):
        odds = odds + F.when(F.col(name) == 1, weight[1]).when(F.col(name) == -1, weight[-1]).otherwise(0.0)
    failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > 50 * n_words")
    return (voted.withColumn("p_good", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= keep_from)).drop(*names))


def run_judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept", "p_good")
