"""A text-quality classifier made of rules.

Small decision trees are grown on statistics of labelled texts.  Each path from a root is
one rule, a conjunction of comparisons; a logistic regression with an L1 penalty gives most
rules no weight, and the few that remain are compiled into one Spark column expression.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from functools import reduce

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import written

STATISTICS = (
    "log_words", "word_length", "symbol_share", "digit_share", "upper_share", "other_share",
    "distinct_words", "top_word", "repeated_next", "distinct_lines", "words_per_line",
    "short_words",
)
# Labelled rows that the rules are learned from, at most; taken by a hash of the id.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY, SEED = 24, 3, 0.0005, 7

SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'-")
DIGITS, UPPER = b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

Rule = list[tuple[str, str, float]]


def statistics(text: str) -> tuple[float, ...]:
    """The values of STATISTICS for one text; all are 0 for a text without words."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    data, count = text.encode(), len(words)
    share = [(len(data) - len(data.translate(None, some))) / len(data)
             for some in (SYMBOLS, DIGITS, UPPER)]
    counts, lines = Counter(words), [line for line in text.split("\n") if line]
    return (
        math.log1p(count), sum(map(len, words)) / count, *share, (len(data) - len(text)) / len(data),
        len(counts) / count, max(counts.values()) / count,
        sum(map(operator.eq, words, words[1:])) / count,
        len(set(lines)) / len(lines), count / len(lines),
        sum(n for word, n in counts.items() if len(word) <= 3) / count,
    )


def text_statistics(text: Column) -> Column:
    """``statistics`` of each text as a struct; NULL counts as an empty text."""
    @F.arrow_udf(f"struct<{','.join(f'{name}:double' for name in STATISTICS)}>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = [statistics(value.as_py()) for value in texts]
        columns = list(zip(*rows, strict=True)) or [()] * len(STATISTICS)
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns], STATISTICS)

    return measure(F.coalesce(text, F.lit("")))


def _paths(node: JavaObject, taken: Rule) -> list[Rule]:
    """The conjunctions that lead to each node below the root of a fitted tree."""
    rules = [taken] if taken else []
    if node.subtreeDepth() > 0:
        name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
        rules += _paths(node.leftChild(), [*taken, (name, "<=", threshold)])
        rules += _paths(node.rightChild(), [*taken, (name, ">", threshold)])
    return rules


def _holds(rule: Rule) -> Column:
    """1.0 where every comparison of the rule holds, else 0.0."""
    tests = [F.col(name) <= value if sign == "<=" else F.col(name) > value
             for name, sign, value in rule]
    return reduce(operator.and_, tests).cast("double")


def fit_rules(labelled: DataFrame) -> tuple[float, list[tuple[Rule, float]]]:
    """Learn an intercept and weighted rules from STATISTICS and ``label`` (0.0 or 1.0).

    With labels of one kind only, or none, there are no rules and the intercept says how
    common the label 1 is.
    """
    some = written(labelled.select(
        "label", *STATISTICS, array_to_vector(F.array(*STATISTICS)).alias("features")).coalesce(1),
        "labelled_statistics")
    total, good = some.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first() or (0, 0.0)
    if good in (0.0, total):
        return math.log((good + 1) / (total - good + 1)), []
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED,
                                    featureSubsetStrategy="sqrt").fit(some)
    paths = [path for tree in forest.trees for path in _paths(tree._call_java("rootNode"), [])]
    rules = [list(rule) for rule in dict.fromkeys(map(tuple, paths))]
    held = some.select("label", array_to_vector(F.array(*map(_holds, rules))).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False,
                               maxIter=60).fit(held)
    weights = model.coefficients.toArray().tolist()
    return model.intercept, [(rule, weight) for rule, weight in zip(rules, weights, strict=True)
                             if weight]


def score(intercept: float, rules: list[tuple[Rule, float]]) -> Column:
    """The probability of label 1 as an expression over the columns of STATISTICS."""
    total = reduce(operator.add, [_holds(rule) * weight for rule, weight in rules],
                   F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: CRC-32 of its id's digits is 0 modulo 5."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn_score(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Column]:
    """The statistics of every document, and the score learned from those with a label."""
    measured = written(docs.select("doc_id", text_statistics(F.col("text")).alias("statistics"))
                       .select("doc_id", "statistics.*"), "text_statistics")
    marks = labels.where("quality in (0, 1)").select(
        "doc_id", F.col("quality").cast("double").alias("label"))
    training = (measured.where(~held_out(F.col("doc_id"))).join(marks, "doc_id")
                .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(TRAINING_ROWS))
    return measured, score(*fit_rules(training))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score, predicted.

    ``labels`` has doc_id and quality (1 good, 0 poor); rows without either are ignored.
    Only documents that are not held out are learned from, and only their texts'
    statistics.  Empty and NULL texts are scored like any other.
    """
    measured, learned = learn_score(docs, labels)
    scored = measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             learned.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    _, learned = learn_score(docs, labels)
    # Measuring twice costs less than moving the texts to their scores.
    measured = docs.select(F.struct("*").alias("row"), text_statistics(F.col("text")).alias("s"))
    return measured.select("row", "s.*").where(learned >= threshold).select("row.*")
