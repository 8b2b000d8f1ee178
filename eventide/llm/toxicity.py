"""Toxicity categories by a chain of linear classifiers.

The first model predicts the first category from a document's words. Each later one
also gets the probabilities of the categories before it. In training these come from
models that did not see the document (out-of-fold), so later models learn how far
earlier predictions can be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import median

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import stored, unused_name

#: Labelled rows that models are fitted on; of more, a share by hash is taken.
MAX_LABELLED = 20_000
FOLDS = 3

#: Words that models know: those in the most labelled documents, at least so many.
VOCABULARY, FEWEST_DOCUMENTS = 20_000, 10

#: Weight of the absolute penalty, which leaves few words with a say.
PENALTY = 1e-3

#: Passes over the labelled rows for each model; the partitions that they are kept in.
ROUNDS, PARTITIONS = 12, 6


@dataclass
class ToxicityChain:
    words: CountVectorizerModel
    models: list[LogisticRegressionModel]
    categories: list[str]
    thresholds: list[float]


def _words(text: str) -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}']+"))


def _unnamed(rows: DataFrame, vector: str, size: int) -> DataFrame:
    """``rows`` whose column ``vector`` has a size, but no name for each entry.

    Every plan, task and file of these rows would repeat all the names.
    """
    return rows.withMetadata(vector, {"ml_attr": {"num_attrs": size}})


def _bags(rows: DataFrame, words: CountVectorizerModel) -> DataFrame:
    """Replace ``words`` by ``bag``, the vector of those that the model knows."""
    return _unnamed(words.transform(rows).drop("words"), "bag", len(words.vocabulary))


def _probability(rows: DataFrame, model: LogisticRegressionModel, k: int) -> DataFrame:
    """Add ``p<k>``; the model reads ``x<k>``."""
    scored = model.transform(rows)
    return scored.withColumn(f"p{k}", vector_to_array("probability")[1]).drop(
        "rawPrediction", "probability", "prediction"
    )


def _inputs(rows: DataFrame, k: int) -> DataFrame:
    """Add ``x<k>``: the words, and the probabilities of the categories before."""
    columns = ["bag", *(f"p{j}" for j in range(k))]
    made = VectorAssembler(inputCols=columns, outputCol=f"x{k}").transform(rows)
    return _unnamed(made, f"x{k}", rows.schema["bag"].metadata["ml_attr"]["num_attrs"] + k)


def _threshold(rows: DataFrame, k: int) -> float:
    """The probability from which F1 is best over out-of-fold predictions; of many, the middle."""
    at = F.floor(F.col(f"p{k}") * 200).cast("int")
    table = rows.groupBy(at.alias("at")).agg(F.sum(f"y{k}").alias("hit"), F.count("*").alias("n"))
    counts = {r["at"]: (r["hit"], r["n"]) for r in table.collect()}
    total = sum(hit for hit, _ in counts.values())
    scores, hits, flagged = {}, 0, 0
    for cut in range(200, 0, -1):
        hit, n = counts.get(cut, (0, 0))
        hits, flagged = hits + hit, flagged + n
        scores[cut] = 2 * hits / max(1, total + flagged)
    best = [cut for cut, score in scores.items() if score == max(scores.values())]
    return median(best) / 200


def train_chain(labelled: DataFrame, categories: list[str]) -> ToxicityChain:
    """Fit one model for each of ``categories``, in their order.

    ``labelled`` has ``text`` and a 0/1 column for each category; rows with a null
    label are left out. Every category needs rows of both kinds.
    """
    known = labelled.select(
        _words("text").alias("words"),
        *(F.col(c).cast("double").alias(f"y{k}") for k, c in enumerate(categories)),
        F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold"),
    ).dropna(subset=[f"y{k}" for k in range(len(categories))])
    # A shuffle: coalescing would also leave the scan before it so few tasks.
    known = stored(known.repartition(PARTITIONS), "labelled")
    words = CountVectorizer(
        inputCol="words", outputCol="bag", vocabSize=VOCABULARY, minDF=FEWEST_DOCUMENTS, binary=True
    ).fit(known)
    rows = _bags(known, words)
    models, thresholds = [], []
    for k, category in enumerate(categories):
        rows = stored(_inputs(rows, k).coalesce(PARTITIONS), "inputs")
        if rows.select(f"y{k}").distinct().count() != 2:
            raise ValueError(f"category {category} needs labels of both kinds")
        learner = LogisticRegression(
            featuresCol=f"x{k}", labelCol=f"y{k}", maxIter=ROUNDS,
            regParam=PENALTY, elasticNetParam=1.0, standardization=False,
        )
        models.append(learner.fit(rows))
        parts = []
        for fold in range(FOLDS):
            model = learner.fit(rows.where(F.col("fold") != fold))
            parts.append(_probability(rows.where(F.col("fold") == fold), model, k))
        rows = parts[0].unionByName(parts[1])
        for part in parts[2:]:
            rows = rows.unionByName(part)
        rows = stored(rows.drop(f"x{k}"), "predictions")
        thresholds.append(_threshold(rows, k))
    return ToxicityChain(words, models, categories, thresholds)


def score_toxicity(docs: DataFrame, chain: ToxicityChain, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of all ``docs`` (with ``text``), and for each category its
    probability ``p_<category>`` and the decision ``is_<category>``.

    A null text counts as empty. Columns of these names are replaced.
    """
    made = [f"{kind}_{c}" for c in chain.categories for kind in ("p", "is")]
    held = unused_name(docs, "held")
    packed = docs.select(F.struct(*keep).alias(held), _words("text").alias("words"))
    rows = _bags(packed, chain.words)
    for k, model in enumerate(chain.models):
        rows = _probability(_inputs(rows, k), model, k).drop(f"x{k}")
    results = {
        f"p_{c}": F.col(f"p{k}") for k, c in enumerate(chain.categories)
    } | {
        f"is_{c}": F.col(f"p{k}") >= chain.thresholds[k] for k, c in enumerate(chain.categories)
    }
    kept = [F.col(held)[c].alias(c) for c in keep if c not in made]
    return rows.select(*kept, *(results[name].alias(name) for name in made))


def label_share(docs: DataFrame, labels: DataFrame, rows: int = MAX_LABELLED) -> DataFrame:
    """``docs`` (doc_id, text) with their ``labels``: about ``rows``, chosen by a hash of the id."""
    usable = labels.where("doc_id is not null")
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(chosen, "doc_id")
