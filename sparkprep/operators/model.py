"""Model training and evaluation on Spark ML: logistic regression, boosted trees, k-nearest
neighbours, confusion counts and classification metrics, importances."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .neighbours import nearest_neighbors


def confusion_matrix(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Counts per (actual, predicted) pair that occurs."""
    return df.groupBy(F.col(label).alias("actual"), F.col(pred).alias("predicted")).agg(F.count(F.lit(1)).alias("n"))


def _safe(a: float, b: float) -> float:
    return a / b if b else 0.0


def metrics_from_confusion(pairs: list[tuple], positive=None, averages=("binary", "macro", "weighted", "micro")) -> list[tuple]:
    """(average, accuracy, precision, recall, f1) rows from (actual, predicted, n) counts.

    binary scores the ``positive`` class; micro pools all classes; macro is the plain mean over
    classes (union of actual and predicted); weighted weights by actual counts. Zero
    denominators give 0.
    """
    classes = sorted({a for a, _p, _n in pairs} | {p for _a, p, _n in pairs}, key=lambda x: (str(type(x)), x))
    total = sum(n for _a, _p, n in pairs)
    correct = sum(n for a, p, n in pairs if a == p)
    acc = _safe(correct, total)
    per = {}
    for c in classes:
        tp = sum(n for a, p, n in pairs if a == c and p == c)
        fp = sum(n for a, p, n in pairs if a != c and p == c)
        fn = sum(n for a, p, n in pairs if a == c and p != c)
        pr, rc = _safe(tp, tp + fp), _safe(tp, tp + fn)
        f1 = _safe(2 * pr * rc, pr + rc)
        per[c] = (pr, rc, f1, tp + fn)
    rows = []
    for avg in averages:
        if avg == "binary":
            pr, rc, f1, _s = per.get(positive, (0.0, 0.0, 0.0, 0))
        elif avg == "macro":
            k = len(classes)
            pr = _safe(sum(v[0] for v in per.values()), k)
            rc = _safe(sum(v[1] for v in per.values()), k)
            f1 = _safe(sum(v[2] for v in per.values()), k)
        elif avg == "weighted":
            pr = _safe(sum(v[0] * v[3] for v in per.values()), total)
            rc = _safe(sum(v[1] * v[3] for v in per.values()), total)
            f1 = _safe(sum(v[2] * v[3] for v in per.values()), total)
        elif avg == "micro":
            pr = rc = f1 = acc
        else:
            raise ValueError(f"unknown average: {avg}")
        rows.append((avg, acc, pr, rc, f1))
    return rows


def classification_metrics(df: DataFrame, label: str, pred: str, positive=1,
                           averages=("binary", "macro", "weighted")) -> DataFrame:
    """Accuracy, precision, recall and F1 per averaging mode, from one grouped count."""
    pairs = [(r["actual"], r["predicted"], int(r["n"])) for r in confusion_matrix(df, label, pred).collect()]
    rows = metrics_from_confusion(pairs, positive, averages)
    return df.sparkSession.createDataFrame(rows, "average string, accuracy double, precision double, recall double, f1 double")


def assemble(features: list[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep")


PRESETS = {
    "default": dict(maxIter=40, maxDepth=5, stepSize=0.1),
    "fast": dict(maxIter=15, maxDepth=4, stepSize=0.2),
    "deep": dict(maxIter=60, maxDepth=6, stepSize=0.05),
}


def train_boosted(df: DataFrame, features: list[str], label: str = "label", preset: str = "default",
                  seed: int = 0, classes: int = 2) -> PipelineModel:
    """Gradient-boosted trees for labels 0 to ``classes - 1``; above two classes, one model each against the rest."""
    gbt = GBTClassifier(featuresCol="features", labelCol=label, seed=seed, maxBins=64, **PRESETS[preset])
    learner = gbt if classes <= 2 else OneVsRest(classifier=gbt, featuresCol="features", labelCol=label)
    return Pipeline(stages=[assemble(features), learner]).fit(df)


@dataclass
class ClassModel:
    """Boosted trees for each class against all others; the most probable class wins."""

    features: list[str]
    trees: dict[str, GBTClassificationModel]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, a class by name, and its ``probability`` among all classes."""
        out, chances = assemble(self.features).transform(df), []
        for i, (name, trees) in enumerate(self.trees.items()):
            named = trees.copy({trees.predictionCol: f"_class_{i}", trees.rawPredictionCol: f"_raw_{i}", trees.probabilityCol: f"_chance_{i}"})
            out = named.transform(out)
            chances.append(F.struct(vector_to_array(F.col(f"_chance_{i}"))[1].alias("chance"), F.lit(-i), F.lit(name).alias("name")))
        best = F.array_max(F.array(*chances))
        scored = out.withColumns({"prediction": best["name"], "probability": best["chance"] / sum(c["chance"] for c in chances)})
        return scored.select(*df.columns, "prediction", "probability")


def train_classes(df: DataFrame, features: list[str], label: str, preset: str = "fast", seed: int = 0) -> ClassModel:
    """Boosted trees for a label of several classes by name, some of them very rare.

    Each class has a model of its own against the rest. Its rows weigh more the rarer they are,
    by the square root of the odds against it, so that a rare class is found without being
    seen everywhere. Rows without a label take no part.
    """
    rows = assemble(features).transform(df.where(F.col(label).isNotNull())).select(label, "features").persist()
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().orderBy(F.desc("count"), label).collect()}
    total, trees = sum(sizes.values()), {}
    for name, size in sizes.items():
        own = F.col(label) == name
        weighed = rows.withColumns({"_own": own.cast("double"), "_weight": F.when(own, math.sqrt(max(total - size, 1) / size)).otherwise(1.0)})
        learner = GBTClassifier(featuresCol="features", labelCol="_own", weightCol="_weight", seed=seed, maxBins=64, **PRESETS[preset])
        trees[name] = learner.fit(weighed)
    rows.unpersist()
    return ClassModel(features, trees)


def positive_probability(pred: DataFrame, col: str = "probability", index: int = 1):
    return vector_to_array(F.col(col))[index]


def feature_importance(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    """Tree importances min-max scaled to [0, 1], sorted descending (ties by name); the mean over one-against-rest models."""
    trees = getattr(model.stages[-1], "models", [model.stages[-1]])
    imp = sum(m.featureImportances.toArray() for m in trees) / len(trees)
    lo, hi = float(min(imp)), float(max(imp))
    scaled = [(f, (float(v) - lo) / (hi - lo) if hi > lo else 0.0) for f, v in zip(features, imp)]
    return sorted(scaled, key=lambda t: (-t[1], t[0]))


def knn_classify(train: DataFrame, test: DataFrame, key: str, features: list[str], label: str, k: int = 3) -> DataFrame:
    """Majority vote of the k nearest training rows (exact neighbours, ties by id); one
    output row per test row, repeats included."""
    nn = nearest_neighbors(test, train, key, key, features, k)
    labels = train.dropDuplicates([key]).select(F.col(key).alias("neighbor_id"), F.col(label).alias("_lab"))
    votes = nn.join(labels, "neighbor_id").groupBy("query_id", "_lab").agg(
        F.count(F.lit(1)).alias("_v"), F.min("k").alias("_first"))
    w = Window.partitionBy("query_id").orderBy(F.col("_v").desc(), F.col("_first"))
    best = votes.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    pred = best.select(F.col("query_id").alias(key), F.col("_lab").alias("prediction"))
    return test.select(key).join(pred, key, "left")


def permutation_importance(model: PipelineModel, test: DataFrame, features: list[str], label: str, key: str,
                           repeats: int = 10, seed: int = 0) -> list[tuple[str, float, float]]:
    """Mean accuracy lost when one feature's test values are shuffled, min-max scaled.

    A shuffle is a seeded permutation: rows are ranked twice by two hash orders and values
    move from one rank to the other through an equi-join on the rank. One join a repeat
    serves all features: each row is scored once a feature, with that value exchanged.
    """
    from ..functions.sampling import exact_rank

    base_pred = model.transform(test)
    base_acc = base_pred.agg(F.avg((F.col("prediction") == F.col(label)).cast("double"))).first()[0]
    ranked = exact_rank(test, key, seed, "perm:rows").select("_rank", label, *features).cache()
    kept = [0.0] * len(features)
    for r in range(repeats):
        donor = exact_rank(test.select(key, *features), key, seed + r + 1, "perm:donor") \
            .select("_rank", *[F.col(f).alias(f"_v{i}") for i, f in enumerate(features)])
        each = ranked.join(donor, "_rank").withColumn("_feature", F.explode(F.sequence(F.lit(0), F.lit(len(features) - 1))))
        shuffled = each.select(label, "_feature", *[
            F.when(F.col("_feature") == i, F.col(f"_v{i}")).otherwise(F.col(f)).alias(f) for i, f in enumerate(features)])
        right = F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("accuracy")
        for row in model.transform(shuffled).groupBy("_feature").agg(right).collect():
            kept[row["_feature"]] += row["accuracy"] / repeats
    ranked.unpersist()
    losses = [(f, base_acc - accuracy) for f, accuracy in zip(features, kept)]
    lo = min(v for _f, v in losses)
    hi = max(v for _f, v in losses)
    return sorted([(f, v, (v - lo) / (hi - lo) if hi > lo else 0.0) for f, v in losses], key=lambda t: (-t[1], t[0]))


def rank_results(scores: DataFrame, by: list[tuple[str, bool]], k: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Multi-key sort with mixed directions (True = descending) and an optional top-k."""
    order = [F.col(c).desc() if desc else F.col(c).asc() for c, desc in by]
    ranked = scores.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.filter(F.col(rank_col) <= k) if k else ranked
