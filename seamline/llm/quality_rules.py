"""Quality filtering by weak supervision.

Simple rules look at counts of a text and vote good (1), bad (-1) or abstain (0).
How far each rule can be trusted is not set by hand: expectation-maximisation
estimates, from how the rules agree over all documents, how often each votes either
way on good and on bad texts. A document's posterior probability of being good then
decides, so that one mistaken rule does not reject a text that the others support.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm.frames import free_name, stored, table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
KEEP_FROM = 0.5
WINDOW = 5

# Rule name: when it votes bad, when it votes good; otherwise it abstains.
RULES = {
    "length": ("n_words < 10", "n_words >= 40"),
    "symbols": ("n_symbols > 0.25 * n_words", "n_symbols <= 0.02 * n_words"),
    "repeated_lines": ("2 * n_dup_lines > n_lines", "n_dup_lines = 0 AND n_lines > 1"),
    "repeated_words": ("n_repeat_words > 0.2 * n_words", "n_repeat_words <= 0.02 * n_words"),
    "capitals": ("n_capital_runs > 0.3 * n_words", "n_capital_runs <= 0.05 * n_words"),
    "word_length": ("word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
                    "word_chars BETWEEN 3 * n_words AND 12 * n_words"),
    "runs_of_marks": ("n_mark_runs > 0.25 * n_words", "n_mark_runs <= 0.05 * n_words"),
    "bare_marks": ("n_bare_marks > 0.15 * n_words", "n_bare_marks <= 0.03 * n_words"),
    "digits": ("n_digits > 0.3 * word_chars", "n_digits <= 0.05 * word_chars"),
}
# How often a rule is expected to cast each vote on good and on bad texts, and the
# share of good texts. This belief counts as much as BELIEF times the documents.
EXPECTED = {-1: (0.005, 0.3), 1: (0.9, 0.7)}
EXPECTED_GOOD = 0.85
BELIEF = 0.3
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_WORD_SPLIT = r"[ \x09-\x0D]"


def text_counts(df: DataFrame, text_col: str, into: str) -> DataFrame:
    """``df`` with a struct column ``into`` of the counts the rules read. A null text
    has no words. All work stays within the row: nothing is shuffled."""
    def name(base: str) -> str:
        return free_name(df, f"{into}_{base}")

    text, words, windows, ranked, places = map(name, ("text", "words", "windows", "ranked", "places"))
    steps = {
        text: F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")),
        words: F.filter(F.split(text, f"{_WORD_SPLIT}+"), lambda w: w != ""),
        # Hashes of the windows of words, by the place of their first word.
        windows: F.expr(f"transform({words}, w -> xxhash64(w))"),
    }
    for column, value in steps.items():
        df = df.withColumn(column, value)
    following = ", ".join(f"get({windows}, i + {k})" for k in range(1, WINDOW))
    df = df.withColumn(windows, F.expr(
        f"slice(transform({windows}, (h, i) -> xxhash64(h, {following})), 1, greatest(size({words}) - {WINDOW - 1}, 0))"))
    df = df.withColumn(ranked, F.expr(
        f"CASE WHEN size(array_distinct({windows})) < size({windows}) "
        f"THEN sort_array(transform({windows}, (h, i) -> struct(h, i))) END"))
    df = df.withColumn(places, F.expr(
        f"sort_array(transform(filter({ranked}, (x, k) -> x.h <=> get({ranked}, k - 1).h OR x.h <=> get({ranked}, k + 1).h), x -> x.i))"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, "\t\r\x0b\x0c", "    ")) != "")
    counts = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        # Every repeated window covers its words up to the start of the next one.
        F.expr(f"coalesce(aggregate(transform({places}, (p, k) -> least({WINDOW}, coalesce(get({places}, k + 1) - p, {WINDOW}))), "
               "0L, (total, n) -> total + n), 0L)").alias("n_repeat_words"),
        F.regexp_count(text, F.lit(r"\p{Lu}{4,}")).cast("long").alias("n_capital_runs"),
        F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~]{2,}")).cast("long").alias("n_mark_runs"),
        F.regexp_count(text, F.lit(r"(?<!\S)[!-/:-@\[-`{-~]++(?!\S)")).cast("long").alias("n_bare_marks"),
        F.regexp_count(text, F.lit("[0-9]")).cast("long").alias("n_digits"),
    )
    return df.withColumn(into, counts).drop(text, words, windows, ranked, places)


def votes(counts: str) -> Column:
    """The votes of all rules on a struct of counts, in the order of ``RULES``."""
    def vote(bad: str, good: str) -> str:
        return f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END"

    listed = ", ".join(vote(*rule) for rule in RULES.values())
    fields = [*COUNTS, "n_lines", "n_capital_runs", "n_mark_runs", "n_bare_marks", "n_digits"]
    for field in fields:
        listed = listed.replace(field, f"{counts}.{field}")
    return F.expr(f"array({listed})")


def fit_rules(patterns: list[tuple[tuple[int, ...], int]], steps: int = 200) -> tuple[float, list[dict[int, float]]]:
    """Prior log-odds of a good text and, for each rule, what each vote adds to them.

    ``patterns`` are the distinct vote tuples with their number of documents. The
    estimates start from and are drawn towards ``EXPECTED``, which keeps "good" and
    "bad" from changing places; a rule that abstains says nothing."""
    documents = sum(n for _, n in patterns) or 1
    belief = BELIEF * documents
    share = {vote: dict(zip((True, False), rates)) for vote, rates in EXPECTED.items()}
    rates = [{vote: dict(by_class) for vote, by_class in share.items()} for _ in RULES]
    prior = EXPECTED_GOOD
    for _ in range(steps):
        weights = [{0: 0.0} | {v: math.log(p[True] / p[False]) for v, p in rate.items()} for rate in rates]
        odds = [math.log(prior / (1 - prior)) + sum(w[v] for w, v in zip(weights, vote)) for vote, _ in patterns]
        good = [1 / (1 + math.exp(-o)) for o in odds]
        in_class = {True: sum(n * g for (_, n), g in zip(patterns, good)),
                    False: sum(n * (1 - g) for (_, n), g in zip(patterns, good))}
        new_prior = (in_class[True] + belief * EXPECTED_GOOD) / (documents + belief)
        for r, rate in enumerate(rates):
            for value, by_class in rate.items():
                voted = [(n, g) for (vote, n), g in zip(patterns, good) if vote[r] == value]
                for kind in by_class:
                    seen = sum(n * (g if kind else 1 - g) for n, g in voted)
                    by_class[kind] = (seen + belief * share[value][kind]) / (in_class[kind] + belief)
        if abs(new_prior - prior) < 1e-9:
            break
        prior = new_prior
    return math.log(prior / (1 - prior)), weights


def quality(voted: DataFrame, votes_col: str, fitted_on: DataFrame | None = None) -> Column:
    """Posterior probability that a text is good, from its votes. The number of
    different vote arrays, and so what reaches the driver, is at most 3 per rule to the
    power of the number of rules."""
    counted = (fitted_on or voted).groupBy(votes_col).count().collect()
    prior, weights = fit_rules([(tuple(row[0]), row[1]) for row in counted])
    odds = F.lit(prior)
    for r, weight in enumerate(weights):
        odds += F.element_at(F.create_map(*(F.lit(x) for item in weight.items() for x in item)),
                             F.col(votes_col)[r])
    return 1 / (1 + F.exp(-odds))


def base_failed(counts: str) -> Column:
    return F.expr(f"{counts}.n_words < {MIN_WORDS} OR "
                  f"100 * {counts}.n_repeat_words > {MAX_REPEATED_PERCENT} * {counts}.n_words")


def keep_good_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without texts that are too short, repeat themselves or are probably bad.

    Null and empty texts are too short; rows are judged one by one, so repeated rows
    share their fate; an empty table stays empty."""
    counts, voted, failed = (free_name(docs, n) for n in ("counts", "votes", "failed"))
    judged = text_counts(docs, text_col, counts).withColumn(voted, votes(counts)).withColumn(failed, base_failed(counts))
    # Written with its votes, as every text would else be counted once to fit the rules and again to apply them.
    judged = stored(judged.drop(counts), "voted-texts")
    return judged.filter(~F.col(failed) & (quality(judged, voted) >= KEEP_FROM)).drop(voted, failed)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, votes, quality probability and verdict of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    judged = text_counts(docs, "text", "counts").withColumn("votes", votes("counts"))
    judged = stored(judged.select("doc_id", "counts", "votes"), "quality-votes")
    failed, probability = base_failed("counts"), quality(judged, "votes")
    return judged.select("doc_id", *(F.col(f"counts.{c}") for c in COUNTS), failed.alias("base_failed"),
                         (~failed & (probability >= KEEP_FROM)).alias("kept"), probability.alias("quality"), "votes")
