"""Toxicity severity scoring using ordinal regression on sparse text features.

A document's features are its hashed words and stems, with log-scaled counts as values. They are
not normalized by document length, so toxic terms carry the same weight in a long text. Spark draws
a bounded training sample and selects the features associated with the grade; the small model is
then fitted on the driver and applied to the corpus without a shuffle.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickwake.llm.frames import let, slices, with_struct_fields
from clickwake.llm.ordinal import CooMatrix, fit_cumulative_link
from clickwake.llm.words import text_or_empty
from clickwake.plans.lineage import create_local_relation, temporary_tables

_STEM_CHARS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and regularization settings for fitting a :class:`SeverityModel`.

    At most ``max_rows`` labeled documents are used, sampled by a hash of their id. At most
    ``max_features`` features are fitted: those that raise the odds of a higher grade by a factor of
    ``min_odds_ratio``, and by ``min_z_score`` standard errors. The first condition excludes common
    words, which keeps the matrix sparse. ``sparsity`` is the L1 (lasso) penalty on the weights.
    """

    max_rows: int = 40_000
    max_features: int = 4096
    min_odds_ratio: float = 5.0
    min_z_score: float = 3.0
    sparsity: float = 0.5


@dataclass(frozen=True)
class SeverityModel:
    """Feature-hash weights shared by all ``grades``, and thresholds between adjacent grades."""

    features: list[int]
    weights: list[float]
    grades: list[int]
    thresholds: list[float]

    def to_json(self) -> str:
        """Serialize the model to a JSON string."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "SeverityModel":
        """Deserialize a model from the output of :meth:`to_json`."""
        return cls(**json.loads(text))


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SeverityModel:
    """Fit a model from a table of ids and integer ``grade`` labels, where 0 means non-toxic.

    Rows with a null id, grade or text are dropped. Texts are deduplicated, and if an id or a text
    has conflicting grades, the highest is used. If fewer than two distinct grades remain, the model
    always predicts the remaining grade, or 0 if there is none.
    """
    spark = docs.sparkSession
    sample = (
        grades.select(F.col(id_col).alias("id"), F.col("grade").cast("int"))
        .where("id is not null and grade is not null")
        .groupBy("id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(config.max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    with temporary_tables(spark, "severity") as store_temp:
        labeled = texts.where("text is not null").join(
            F.broadcast(store_temp(sample)), "id"
        )
        deduplicated = labeled.groupBy("text").agg(F.max("grade").alias("grade"))
        examples = store_temp(
            deduplicated.select(
                F.xxhash64("text").alias("id"),
                "grade",
                _feature_array("text").alias("terms"),
            )
        )
        grade_counts = dict(examples.groupBy("grade").count().collect())
        levels = sorted(grade_counts)
        if len(levels) < 2:
            return SeverityModel([], [], levels or [0], [])
        features = _select_features(examples, grade_counts, config)
        matrix, labels = _build_training_matrix(examples, features)

    weights, thresholds = fit_cumulative_link(
        matrix, np.searchsorted(levels, labels), config.sparsity
    )
    features = features[weights != 0]
    weights = weights[weights != 0]
    return SeverityModel(
        features.tolist(), weights.tolist(), levels, thresholds.tolist()
    )


def grade_severity(
    docs: DataFrame, model: SeverityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, ``toxic_probability`` and ``toxic``.

    Toxic means a grade above 0. A score exactly on a threshold gets the lower grade. Null and empty
    texts have no features, and score the same as out-of-vocabulary text. Each row is scored
    independently and in full, so duplicate rows and null ids need no special handling. Existing
    columns with the output names are replaced.
    """

    @F.arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = np.array(model.features, np.int64)
        for texts in slices(batches):
            rows, features, values = _extract_features(texts, vocabulary)
            weights = np.array(model.weights)[np.searchsorted(vocabulary, features)]
            yield pa.array(
                np.bincount(rows, weights * values, len(texts)), pa.float64()
            )

    def build_prediction(score: Column) -> Column:
        min_grade = model.grades[0]
        expected = F.lit(float(min_grade))
        grade = F.lit(min_grade)
        p_toxic = F.lit(float(min_grade > 0))
        for lower, upper, threshold in zip(
            model.grades, model.grades[1:], model.thresholds
        ):
            p_exceeds = 1 / (1 + F.exp(threshold - score))
            expected += (upper - lower) * p_exceeds
            grade = F.when(score > threshold, upper).otherwise(grade)
            p_toxic = p_exceeds if lower <= 0 < upper else p_toxic
        return F.struct(
            expected.alias("expected_severity"),
            grade.alias("grade"),
            p_toxic.alias("toxic_probability"),
            (grade > 0).alias("toxic"),
        )

    return with_struct_fields(
        docs, let(score_udf(_sanitize_text(text_col)), build_prediction)
    )


def _sanitize_text(text_col: str) -> Column:
    return F.make_valid_utf8(text_or_empty(text_col))


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the row index, hash and value of each feature in a batch of texts, in row order."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), r"[\pP\pS]+", " ")
    word_lists = pc.utf8_split_whitespace(normalized)
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    rows = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    encoded = words.filter(is_word).dictionary_encode()

    stems = pc.utf8_slice_codeunits(
        encoded.dictionary, 0, _STEM_CHARS
    ).dictionary_encode()
    hashes = np.concatenate(
        [_hash_terms(encoded.dictionary, seed=0), _hash_terms(stems.dictionary, seed=1)]
    )
    codes = encoded.indices.to_numpy()
    codes = np.concatenate(
        [codes, len(encoded.dictionary) + stems.indices.to_numpy()[codes]]
    )
    flat_indices = np.tile(rows, 2) * len(hashes) + codes
    if vocabulary is not None:
        flat_indices = flat_indices[np.isin(hashes, vocabulary)[codes]]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, codes = np.divmod(flat_indices, max(len(hashes), 1))
    return rows, hashes[codes], np.log2(1 + counts)


def _hash_terms(terms: pa.Array, seed: int) -> np.ndarray:
    encoded = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.array(
        [xxh3_64_intdigest(term, seed) for term in encoded], np.uint64
    ).view(np.int64)


def _feature_array(text_col: str) -> Column:
    """Return a text's features as an array of (feature, value) structs."""

    @F.arrow_udf("array<struct<feature: bigint, value: float>>")
    def featurize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices(batches):
            rows, features, values = _extract_features(texts)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
            fields = {"feature": features, "value": values.astype(np.float32)}
            yield pa.ListArray.from_arrays(
                offsets, pa.record_batch(fields).to_struct_array()
            )

    return featurize_udf(_sanitize_text(text_col))


def _select_features(
    examples: DataFrame, grade_counts: dict[int, int], config: TrainingConfig
) -> np.ndarray:
    """Return the features with the highest z-scores at any grade threshold, sorted by hash."""

    def z_score_above(grade: int) -> Column:
        base_rate = sum(
            count for level, count in grade_counts.items() if level > grade
        ) / sum(grade_counts.values())
        rate = F.count_if(F.col("grade") > grade) / F.count("*")
        meets_odds_ratio = rate * (
            1 - base_rate
        ) >= config.min_odds_ratio * base_rate * (1 - rate)
        return F.when(
            meets_odds_ratio,
            (rate - base_rate) * F.sqrt(F.count("*") / (base_rate * (1 - base_rate))),
        )

    z_score = F.array_max(F.array(*map(z_score_above, sorted(grade_counts)[:-1])))
    top_features = (
        examples.select("grade", F.explode("terms.feature").alias("feature"))
        .groupBy("feature")
        .agg(z_score.alias("z_score"), F.count("*").alias("documents"))
        .where((F.col("z_score") >= config.min_z_score) & (F.col("documents") > 1))
        .orderBy(F.desc("z_score"), "feature")
        .take(config.max_features)
    )
    return np.array(sorted(row.feature for row in top_features), np.int64)


def _build_training_matrix(
    examples: DataFrame, features: np.ndarray
) -> tuple[CooMatrix, np.ndarray]:
    """Collect the sample's selected feature values and grades, in a deterministic order."""
    selected_features = create_local_relation(
        examples.sparkSession, features[:, None].tolist(), "feature bigint"
    )
    entries = examples.select("id", F.inline("terms")).join(
        F.broadcast(selected_features), "feature"
    )
    entries = entries.toArrow().sort_by([("id", "ascending"), ("feature", "ascending")])
    rows = examples.select("id", "grade").toArrow().sort_by("id")
    matrix = CooMatrix(
        np.searchsorted(rows["id"].to_numpy(), entries["id"].to_numpy()),
        np.searchsorted(features, entries["feature"].to_numpy()),
        entries["value"].to_numpy(),
        (rows.num_rows, len(features)),
    )
    return matrix, rows["grade"].to_numpy()
