"""Gradient-boosted trees that classify candidate spans by their format and context.

The trees are trained with MLlib, then converted to literal arrays that a SQL expression traverses. Spans
are therefore scored within their document's row, and documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.llm.columns import bind_once
from atrium.llm.isotonic import fit_isotonic_regression
from atrium.llm.pii import generators
from atrium.llm.pii.generators import PII_KINDS, LOOSE_GENERATORS, find_candidate_spans
from atrium.sources import files
from atrium.sources.scratch import new_scratch_path, stage

# Each pattern's match count within the span's value is used as a feature.
_FORMAT_PATTERNS = {
    "digits": "[0-9]",
    "upper": "[A-Z]",
    "beyond_hex": "[G-Zg-z]",
    "groups": "[A-Za-z0-9]+",
    "dots": r"\.",
    "colons": ":",
    "brackets": r"[\[(]",
    "dialling_start": r"^[+(0]",
    "three_three_four": r"\d{3}\D+\d{3}\D\d{4}$",
    "three_two_four": r"^\d{3}\D\d{2}\D\d{4}$",
    "year": r"^(?:19|20)\d\d\D|\D(?:19|20)\d\d$",
    "long_hex_group": r"\p{XDigit}{3}:|::",
    "domain_end": r"(?i)\W(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
    "disguised": r"(?i)[@\[(]|\x20dot\x20",
    "prose_around_at": r"(?i)^(?:us|me|him|her|them|it|you|more|here|online|form|page|site) | at (?:the |an? |www\.)",
    "key_prefix": r"^(?:[a-z]{2,4}_|AKIA)",
}

# Keywords before a span that indicate each kind of PII.
_CONTEXT_PATTERNS = {
    "email": "e?-?mail|write|contact|correo|courriel",
    "ip": "ip|host|client|server|login",
    "card": "card|visa|amex|karte|carte|tarjeta",
    "phone": "phone|t[eé]l|call|mobile?|fax|cell|m[oó]vil|handy",
    "national_id": "ssn|social security|tax id|national id",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "token|secret|key|passw|bearer|auth",
}

# Keywords before or after a span that indicate a number is not PII.
_NON_PII_BEFORE_PATTERN = "order|invoice|isbn|version|build|ticket|serial|sku|commit|sha|md5|checksum|page|total|ref|part"
_NON_PII_AFTER_PATTERN = "usd|eur|km|kg|bytes|people|items|views|dollars|%"


def span_features(span: Column) -> Column:
    """Return the feature vector of a candidate span as an array of doubles."""
    left_context = F.lower(span.before)
    patterns_by_kind = F.create_map(
        *(
            F.lit(part)
            for kind, keywords in _CONTEXT_PATTERNS.items()
            for part in (kind, rf"(?<![a-z])(?:{keywords})")
        )
    )
    features = [
        *(span.kind == kind for kind in PII_KINDS),
        *(
            F.regexp_count(span.value, F.lit(pattern))
            for pattern in _FORMAT_PATTERNS.values()
        ),
        F.length(span.value),
        ((span.kind == "card") & generators.is_card(span.value))
        | ((span.kind == "iban") & (generators.iban_remainder(span.value) == 1)),
        F.regexp_like(left_context, patterns_by_kind[span.kind]),
        left_context.rlike(
            rf"(?<![a-z])(?:{_NON_PII_BEFORE_PATTERN})\w*\W*(?:no|number|id)?\W*$"
        ),
        left_context.rlike(r"""[=:]\s*["']?$"""),
        F.lower(span.after).rlike(rf"^\s*(?:{_NON_PII_AFTER_PATTERN})"),
    ]
    return F.array(*(feature.cast("double") for feature in features))


@dataclass(frozen=True)
class TreeNode:
    """A tree node. Splits go to the next node if ``feature <= value``, else to ``right``. Leaves have ``feature`` -1."""

    feature: int
    value: float
    right: int


def _array_literal(values: Iterable[float], element_type: str) -> Column:
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(
        f"array<{element_type}>"
    )


@dataclass(frozen=True)
class TreeEnsemble:
    """A gradient-boosted tree ensemble stored as a flat list of nodes."""

    nodes: tuple[TreeNode, ...]
    roots: tuple[int, ...]
    depth: int

    @classmethod
    def fit(cls, train_df: DataFrame, rounds: int, depth: int) -> TreeEnsemble:
        """Train the ensemble on ``(features, label)`` rows."""
        classifier = GBTClassifier(
            maxIter=rounds, maxDepth=depth, stepSize=0.3, minInstancesPerNode=3, seed=0
        )
        model = classifier.fit(
            train_df.select(array_to_vector("features").alias("features"), "label")
        )
        return cls.of(model, train_df.sparkSession)

    @classmethod
    def of(cls, model: GBTClassificationModel, spark: SparkSession) -> TreeEnsemble:
        """Convert an MLlib model by reading its saved node table, which numbers each tree's nodes in pre-order."""
        path = new_scratch_path(spark, "trees")
        weights = model.treeWeights
        nodes = []
        roots = []
        model.save(path)
        for tree_id, node in sorted(
            spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
        ):
            if node.id == 0:
                roots.append(len(nodes))
            if node.leftChild < 0:
                nodes.append(
                    TreeNode(-1, weights[tree_id] * node.prediction, len(nodes))
                )
            else:
                (threshold,) = node.split.leftCategoriesOrThreshold
                nodes.append(
                    TreeNode(
                        node.split.featureIndex, threshold, roots[-1] + node.rightChild
                    )
                )
        return cls(tuple(nodes), tuple(roots), model.getMaxDepth())

    def margin(self, features: Column) -> Column:
        """Return the raw margin for a feature vector: the sum of its leaf values across all trees."""
        feature_indices = _array_literal((node.feature for node in self.nodes), "int")
        values = _array_literal((node.value for node in self.nodes), "double")
        right_children = _array_literal((node.right for node in self.nodes), "int")

        def sum_leaf_values(vector: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return F.when(
                    F.get(vector, feature_indices[node]) <= values[node], node + 1
                ).otherwise(right_children[node])

            levels = F.sequence(F.lit(1), F.lit(self.depth))
            leaves = F.transform(
                _array_literal(self.roots, "int"),
                lambda root: F.aggregate(levels, root, descend),
            )
            return F.aggregate(leaves, F.lit(0.0), lambda acc, leaf: acc + values[leaf])

        return bind_once(features, sum_leaf_values)


def _calibrate_threshold(scored_df: DataFrame, confidence: float) -> float:
    """Return the margin threshold at which the calibrated probability reaches ``confidence``."""
    prev_high = -1.0
    for step in fit_isotonic_regression(scored_df, -10.0, 10.0):
        if step.probability >= confidence:
            return (min(prev_high, step.low) + step.low) / 2
        prev_high = step.high
    return math.inf


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble with a redaction margin threshold for each kind of PII."""

    trees: TreeEnsemble
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated_df: DataFrame,
        confidence: float = 0.7,
        rounds: int = 8,
        depth: int = 7,
    ) -> SpanModel:
        """Train on texts with ground-truth ``spans``, an array of ``(start, end, kind)``.

        A candidate is labelled positive if it exactly matches a ground-truth span. A quarter of the texts is held
        out to calibrate each kind's threshold. A kind that never reaches ``confidence`` is never selected.
        """
        span = F.col("span")
        is_positive = F.exists(
            "spans",
            lambda s: (s.start == span.start)
            & (s.end == span.end)
            & (s.kind == span.kind),
        )
        candidates_df = annotated_df.select(
            "text",
            "spans",
            F.explode(find_candidate_spans(F.col("text"), LOOSE_GENERATORS)).alias(
                "span"
            ),
        )
        examples_df = stage(
            candidates_df.select(
                span.kind.alias("kind"),
                span_features(span).alias("features"),
                is_positive.eqNullSafe(True).cast("int").alias("label"),
                (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("calibrates"),
            )
        )
        trees = TreeEnsemble.fit(examples_df.filter("NOT calibrates"), rounds, depth)
        score = trees.margin(F.col("features")).alias("score")
        scored_df = stage(
            examples_df.filter("calibrates").select("kind", "label", score)
        )
        return cls(
            trees,
            {
                kind: _calibrate_threshold(
                    scored_df.filter(F.col("kind") == kind), confidence
                )
                for kind in PII_KINDS
            },
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.write_json(spark, path, astuple(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SpanModel:
        """Load a saved model."""
        (nodes, roots, depth), thresholds = files.read_json(spark, path)
        return cls(
            TreeEnsemble(tuple(TreeNode(*node) for node in nodes), tuple(roots), depth),
            thresholds,
        )

    def selects(self, span: Column) -> Column:
        """Predict whether a candidate span is PII."""
        thresholds_by_kind = F.create_map(
            *(F.lit(part) for entry in self.thresholds.items() for part in entry)
        )
        return self.trees.margin(span_features(span)) >= thresholds_by_kind[span.kind]
