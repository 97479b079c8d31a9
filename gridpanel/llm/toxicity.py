"""Detect toxic passages as maximal-scoring segments of word log-odds, and score documents by their significance.

In clean text of n words, the expected number of segments scoring at least s (the E-value) is about
K * n * exp(-decay * s) (Karlin and Altschul, 1990). Both constants are fitted on clean training texts. A passage is
significant if its E-value is below 1, and a document's evidence is the sum of -ln(E-value) over those passages.
Passages with equal scores count once, since a repeat adds no evidence. Logistic regression calibrates the evidence
to a probability.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.batches import (
    map_text_batches,
    slice_by_bytes,
    compute_task_count,
    sanitize_text,
)
from gridpanel.llm.segments import find_maximal_segments
from gridpanel.llm.sums import sum_over_texts
from gridpanel.llm.word_odds import NUM_HASH_BUCKETS, SCORE_UNIT, WordOdds, add_counts
from gridpanel.llm.words import TokenizedTexts, mix64
from gridpanel.operators.joins import attach, broadcast_if_small
from gridpanel.storage.workspace import materialize, measure

MAX_EXAMPLES = 200_000

_NUM_MINHASHES = 7
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "expected": pa.float64(),
    }
)
_FINDINGS_SCHEMA = "evidence double, passages array<struct<start: long, end: long, log_odds: double, expected: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Word counts, tail parameters for segment scores in clean text, and logistic calibration coefficients."""

    counts: Broadcast
    base_rate: float
    decay: float
    log_k: float
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "ToxicityModel":
        """Train on documents whose ``doc_id`` has a ``toxic`` label, hash-sampled down to about ``max_examples``.

        Null ids and labels are ignored, and an id with conflicting labels counts as toxic. A text and its
        near-duplicates have a combined weight of one. With no toxic examples, all texts get the same score, below 0.5.
        """
        examples = _add_duplicate_weights(
            _select_training_examples(docs, labels, max_examples)
        )

        def accumulate_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            add_counts(
                acc,
                TokenizedTexts(batch["text"]),
                batch["toxic"].to_numpy(),
                batch["weight"].to_numpy(),
            )

        counts = sum_over_texts(examples, accumulate_counts, (2, NUM_HASH_BUCKETS))
        base_rate = float(
            (counts[1].sum(dtype=float) + 1) / (counts.sum(dtype=float) + 2)
        )
        counts_bc = docs.sparkSession.sparkContext.broadcast(counts)
        out_of_sample = materialize(
            _score_out_of_sample_segments(examples, counts_bc, base_rate)
        )
        decay, log_k = _fit_exponential_tail(out_of_sample.where("toxic = 0"))
        significance_sql = f"greatest({decay}D * score - {log_k}D - ln(words), 0D)"
        evidence = F.expr(
            f"aggregate(array_distinct(scores), 0D, (total, score) -> total + {significance_sql})"
        )
        # Rounding the logarithm limits the collected result to a few thousand bins.
        bins = (
            out_of_sample.groupBy(F.round(F.log1p(evidence), 2), "toxic")
            .agg(F.sum("weight"))
            .collect()
        )
        return cls(
            counts_bc,
            base_rate,
            decay,
            log_k,
            *_fit_logistic_curve(np.array(sorted(bins)).reshape(-1, 3)),
        )

    def findings(self, text: Column | str) -> Column:
        """Return a struct column with each text's ``evidence`` and significant ``passages``."""
        return map_text_batches(text, lambda: self._examine, _FINDINGS_SCHEMA)

    def probability(self, findings: Column) -> Column:
        return 1 / (
            1 + F.exp(-self.intercept - self.slope * F.log1p(findings["evidence"]))
        )

    def _examine(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        segments = find_maximal_segments(
            WordOdds(self.counts.value, self.base_rate).scores(words), words.bounds
        )
        text_idx = words.text_of[segments[:, 0]]
        significance = (
            self.decay * SCORE_UNIT * segments[:, 2]
            - self.log_k
            - np.log(words.counts[text_idx])
        )
        evidence_terms = [set() for _ in range(len(texts))]
        passages = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(significance > 0).tolist():
            first, last, score = segments[i].tolist()
            evidence_terms[text_idx[i]].add(significance[i])
            passages[text_idx[i]].append(
                (
                    *words.characters(first, last),
                    SCORE_UNIT * score,
                    math.exp(-significance[i]),
                )
            )
        evidence = pa.array(map(math.fsum, evidence_terms), pa.float64())
        return pa.StructArray.from_arrays(
            [evidence, pa.array(passages, pa.list_(_PASSAGE_TYPE))],
            ["evidence", "passages"],
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the significant ``passages`` for each row, using only its text.

    Each passage has ``start`` and ``end`` character offsets, its ``log_odds``, and ``expected``, its E-value in a clean
    text of the same length. Null or empty text gets no passages and the minimum score, and long text is not truncated.
    Identical texts get identical scores. Duplicate rows and null ids are preserved, empty input returns no rows, and
    other columns are ignored.
    """
    findings_df = docs.select("doc_id", model.findings("text").alias("findings"))
    return findings_df.select(
        "doc_id",
        model.probability(F.col("findings")).alias("score"),
        "findings.passages",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose toxicity score is below ``threshold``, preserving all columns."""
    return docs.where(model.probability(model.findings("text")) < threshold)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    toxic = F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    doc_labels, stats = measure(
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(toxic)
    )
    sample = doc_labels.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(stats["rows"], 1))) < max_examples
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(sample, min(stats["rows"], max_examples)), "doc_id"
    )
    return labelled.select(sanitize_text("text").alias("text"), "toxic")


def _add_duplicate_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` of 1 / near-duplicate count, so a heavily duplicated text cannot make all its words look toxic.

    The count is estimated as the median, over the text's MinHash values, of the number of examples sharing each value.
    """
    hashed, stats = measure(examples.withColumn("content", F.xxhash64("text")))
    # Coalesce because sampling a large corpus leaves many small partitions, and each task allocates a count table.
    hashed = hashed.coalesce(
        compute_task_count(hashed.sparkSession, -(-stats["rows"] // 250), 10)
    )
    signatures = map_text_batches("text", lambda: _compute_minhashes, "array<long>")
    minhash_df = materialize(
        hashed.select("content", F.explode(signatures).alias("signature"))
    )
    match_counts = attach(
        minhash_df.distinct(), minhash_df.groupBy("signature").count(), ["signature"]
    )
    # Round to multiples of a power of two so floating-point sums are exact in any order.
    weights = match_counts.groupBy("content").agg(
        (F.ceil(2**20 / F.median("count")) / 2**20).alias("weight")
    )
    return hashed.join(
        broadcast_if_small(materialize(weights), stats["rows"]), "content"
    ).drop("content")


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Compute the MinHash signature of each text's word bigrams."""
    words = TokenizedTexts(texts)
    has_words = words.counts > 0
    starts = words.bounds[:-1][has_words]
    prev_hashes = np.roll(words.hashes, 1)
    prev_hashes[starts] = 0
    bigram_hashes = mix64(prev_hashes) + words.hashes
    minhashes = np.tile(np.arange(_NUM_MINHASHES), (len(texts), 1))
    for hash_idx in range(_NUM_MINHASHES):
        bigram_hashes = mix64(bigram_hashes)
        minhashes[has_words, hash_idx] = np.minimum.reduceat(
            bigram_hashes.view(np.int64), starts
        )
    return pa.FixedSizeListArray.from_arrays(minhashes.ravel(), _NUM_MINHASHES).cast(
        pa.list_(pa.int64())
    )


def _score_out_of_sample_segments(
    examples: DataFrame, counts: Broadcast, base_rate: float
) -> DataFrame:
    """Return each example's word count (``words``) and leave-one-out segment ``scores``."""

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch["text"])
        word_scores = WordOdds(counts.value, base_rate).unseen_scores(
            words, batch["toxic"].to_numpy()
        )
        segment_starts, _, scores = find_maximal_segments(word_scores, words.bounds).T
        scores_per_text = pa.ListArray.from_arrays(
            np.searchsorted(segment_starts, words.bounds), SCORE_UNIT * scores
        )
        columns = [batch["toxic"], batch["weight"], words.counts, scores_per_text]
        return pa.record_batch(columns, ["toxic", "weight", "words", "scores"])

    return examples.mapInArrow(
        lambda batches: (
            score_batch(batch[chunk])
            for batch in batches
            for chunk in slice_by_bytes(batch["text"])
        ),
        "toxic int, weight double, words long, scores array<double>",
    )


def _fit_exponential_tail(clean_df: DataFrame) -> tuple[float, float]:
    """Fit an exponential tail to the top segment scores (about one per clean text) and return the decay and ln K."""
    num_texts, num_words = (
        total or 1
        for total in clean_df.selectExpr("sum(weight)", "sum(weight * words)").first()
    )
    bins = clean_df.select(F.explode("scores").alias("score"), "weight").groupBy(
        F.round(F.log1p("score"), 2)
    )
    histogram = np.array(
        sorted(bins.agg(F.sum("weight")).collect(), reverse=True)
    ).reshape(-1, 2)
    tail = histogram[: np.searchsorted(np.cumsum(histogram[:, 1]), num_texts) + 1]
    scores, weights = np.expm1(tail[:, 0]), tail[:, 1]
    threshold = scores[-1] if len(tail) else 0.0
    # One pseudo-observation at threshold + 1 shrinks the estimate towards 1, the decay of true log-odds.
    decay = (weights.sum() + 1) / (weights @ (scores - threshold) + 1)
    return float(decay), float(
        math.log((weights.sum() + 1) / num_words) + decay * threshold
    )


def _fit_logistic_curve(bins: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to (feature, label, weight) rows using Newton's method.

    Returns the intercept and a non-negative slope. A weak prior keeps them finite when the classes are perfectly
    separable, and keeps the prediction below 0.5 when there are no rows.
    """
    design, (toxic, weights) = (
        np.column_stack([np.ones(len(bins)), bins[:, 0]]),
        bins[:, 1:].T,
    )
    prior, precision = np.array([-1.0, 0.0]), 0.1

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - toxic * logits)
            + precision / 2 * ((coefs - prior) ** 2).sum()
        )

    coefs = prior
    for _ in range(50):
        fitted = np.exp(-np.logaddexp(0, -design @ coefs))
        gradient = design.T @ (weights * (fitted - toxic)) + precision * (coefs - prior)
        step = np.linalg.solve(
            design.T * (weights * fitted * (1 - fitted)) @ design
            + precision * np.eye(2),
            gradient,
        )
        coefs = min((coefs - step / 2**halvings for halvings in range(12)), key=loss)
    if coefs[1] < 0:
        return _fit_logistic_curve(bins * [0, 1, 1])
    return float(coefs[0]), float(coefs[1])
