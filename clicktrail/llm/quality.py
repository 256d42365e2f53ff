"""Document quality scored by a sparse ensemble of rules.

Shallow trees are grown on labelled documents; every path from a root to a node is
a rule, a conjunction of comparisons between text statistics and thresholds. An L1
logistic regression over all rules keeps the few that matter and weighs them. The
model is then written out as one column expression, so scoring is a projection
over the texts without any join, shuffle or Python.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on at most, drawn by a hash of their id.
TRAINING_DOCUMENTS = 20_000
TREES = 12
DEPTH = 3
L1_PENALTY = 0.002
#: A character that is no part of words, numbers or their punctuation.
SYMBOL = "[^\\s\\p{L}0-9.,;:'\"?()-]"


def statistics(text: Column) -> dict[str, Column]:
    """What a text looks like, each a number between 0 and about 1 or a small average; 0 for an empty text."""
    # Texts are mostly letters, so counting everything else takes far fewer matches.
    letters = F.greatest(F.char_length(text) - F.regexp_count(text, F.lit("\\P{L}")), F.lit(1))
    spaces = F.regexp_count(text, F.lit("\\s+"))
    tokens = F.greatest(spaces, F.lit(1))
    length = F.greatest(F.char_length(text), F.lit(1))
    return {
        "upper_letters": F.regexp_count(text, F.lit("\\p{Lu}")) / letters,
        "letters": letters / length,
        "digits": F.regexp_count(text, F.lit("[0-9]")) / length,
        "word_length": length / tokens / 20,
        "symbol_words": F.regexp_count(text, F.lit(f"(?<!{SYMBOL}){SYMBOL}{{2,}}+(?=\\s|$)")) / tokens,
        "lone_symbols": F.regexp_count(text, F.lit("\\s[^\\s\\p{L}0-9]++(?=\\s)")) / tokens,
        "repeated_words": F.regexp_count(text, F.lit("(?<!\\S)(\\S++)(?=\\s++\\1(?!\\S))")) / tokens,
        "sentence_ends": F.regexp_count(text, F.lit("[.!?](?=\\s|$)")) / tokens,
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, is it above the threshold, threshold)."""

    terms: tuple[tuple[str, bool, float], ...]

    def holds(self, values: dict[str, Column]) -> Column:
        tests = [values[name] > limit if above else values[name] <= limit for name, above, limit in self.terms]
        return functools.reduce(operator.and_, tests)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the weights of the rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, values: dict[str, Column]) -> Column:
        """The score as a column, given the statistics as columns."""
        terms = [F.when(rule.holds(values), F.lit(w)).otherwise(0.0) for rule, w in self.weights.items()]
        total = functools.reduce(operator.add, terms, F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_rules(tree, names: list[str]) -> set[Rule]:
    """The path to every node but the root of one fitted tree."""
    rules = set()

    def walk(node, path: tuple[tuple[str, bool, float], ...]) -> None:
        if path:
            rules.add(Rule(path))
        if node.getClass().getSimpleName() == "InternalNode":
            name, limit = names[node.split().featureIndex()], node.split().threshold()
            walk(node.leftChild(), (*path, (name, False, limit)))
            walk(node.rightChild(), (*path, (name, True, limit)))

    walk(tree._call_java("rootNode"), ())
    return rules


def fit_quality_rules(
    documents: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS
) -> RuleEnsemble:
    """Learn to tell label 1 from label 0 (`labels`: doc_id, quality) by the texts alone.

    Rows of `labels` without an id or label are left out; NULL texts count as empty.
    Without labels of both kinds every document scores their mean, or 1 if there are none.
    """
    chosen = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    joined = documents.select("doc_id", text.alias("text")).join(F.broadcast(chosen), "doc_id")
    values = statistics(F.col("text"))
    names = list(values)
    rows = joined.select("label", *[value.alias(name) for name, value in values.items()]).toPandas()
    counts = rows["label"].value_counts()
    if len(counts) < 2:
        return RuleEnsemble(-20.0 if len(counts) and counts.index[0] == 0 else 20.0, {})
    rows["weight"] = rows["label"].map(len(rows) / 2 / counts)
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    sample = documents.sparkSession.createDataFrame(rows).coalesce(1)
    with_vector = VectorAssembler(inputCols=names, outputCol="statistics").transform(sample).cache()
    forest = RandomForestClassifier(
        featuresCol="statistics", labelCol="label", weightCol="weight",
        numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=1,
    ).fit(with_vector)
    rules = sorted({r for tree in forest.trees for r in tree_rules(tree, names)}, key=lambda r: r.terms)
    columns = {name: F.col(name) for name in names}
    held = with_vector.select(
        "label", "weight", *[r.holds(columns).cast("double").alias(f"rule{i}") for i, r in enumerate(rules)]
    )
    inputs = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="rules")
    model = LogisticRegression(
        featuresCol="rules", labelCol="label", weightCol="weight",
        elasticNetParam=1.0, regParam=L1_PENALTY, maxIter=60,
    ).fit(inputs.transform(held))
    with_vector.unpersist()
    kept = {rule: float(w) for rule, w in zip(rules, model.coefficients.toArray()) if w}
    return RuleEnsemble(float(model.intercept), kept)


def scored(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Every document row with its score between 0 and 1: columns document (the row as a struct), score.

    NULL texts are scored as empty. Repeated rows are scored each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = F.struct(*[value.alias(name) for name, value in statistics(text).items()])
    # As the argument of a function the statistics are computed once, not once in every rule.
    score = F.transform(F.array(measured), lambda m: model.score({name: m[name] for name in statistics(text)}))
    return documents.select(F.struct("*").alias("document"), score[0].alias("score"))
