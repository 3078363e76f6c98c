"""Quality filtering with weak supervision, using built-in Spark functions.

Each rule is a labeling function that votes good or bad, or abstains. No single rule has a veto: a
label model learns rule accuracies from the votes across the corpus and estimates the probability
that each document is good.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.errors import InputError
from spokewise.llm import label_model
from spokewise.llm.documents import KEY, doc_id, pack_documents, text_or_empty
from spokewise.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from spokewise.llm.text_signals import with_signals
from spokewise.scaling.scratch import materialize_and_clean_shuffles

# The model is fitted on one count per vote pattern, and n rules produce up to 3 ** n patterns.
MAX_RULES = 12


class Rule(NamedTuple):
    """Two SQL predicates over the ``text_signals`` counts. The rule abstains if neither matches."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        "n_non_letters < 0.08 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    Rule(
        "capitals", "n_capital_runs < 0.05 * n_words", "n_capital_runs > 0.3 * n_words"
    ),
    Rule(
        "exclamations",
        "n_exclamations < 0.02 * n_words",
        "n_exclamations > 0.2 * n_words",
    ),
    Rule(
        "real_words",
        "n_letterless_words < 0.05 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines = 0 AND n_lines >= 3",
        "n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "repeated_words",
        "n_repeat_words < 0.15 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    Rule(
        "function_words",
        "n_function_words > 0.1 * n_words",
        "n_function_words < 0.03 * n_words AND n_words >= 50",
    ),
    Rule(
        "word_length",
        "word_chars > 3.5 * n_words AND word_chars < 8 * n_words",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Labeling rules, the minimum quality score, and hard filters applied regardless of votes."""

    rules: Sequence[Rule] = RULES
    min_quality: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50

    def __post_init__(self):
        if (
            not 0
            < len({rule.name for rule in self.rules})
            == len(self.rules)
            <= MAX_RULES
        ):
            raise InputError(f"expected 1 to {MAX_RULES} rules with different names")


@dataclass(frozen=True)
class Assessment:
    docs: DataFrame
    model: LabelModel
    _scores: DataFrame

    def scores(self) -> DataFrame:
        """Return per-row doc_id, signals, ``base_failed``, ``kept``, ``quality`` and ``votes``."""
        return self._scores.drop(*KEY)

    def kept_documents(self) -> DataFrame:
        """Return the input rows that pass the quality filter, unchanged."""
        rejected_keys = self._scores.filter(~F.col("kept")).select(*KEY).distinct()
        return (
            pack_documents(self.docs)
            .join(rejected_keys, KEY, "left_anti")
            .select("row.*")
        )


def assess_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> Assessment:
    """Apply the rules to each full text, fit the label model and score every document.

    Text is read once and never shuffled. Null text is treated as empty, so it fails the minimum
    word count. Every row is scored and contributes to the fit regardless of its ID, including
    duplicates. Other columns are ignored. For an empty corpus, the model keeps its initial
    parameters.
    """
    texts = pack_documents(docs, doc_id=doc_id(), text=text_or_empty()).drop("row")
    signals = materialize_and_clean_shuffles(with_signals(texts))
    votes_struct = F.struct(*(rule.vote().alias(rule.name) for rule in policy.rules))
    labeled = signals.withColumn("votes", votes_struct)

    pattern_counts = {
        tuple(votes): count
        for votes, count in labeled.groupBy("votes").count().collect()
    }
    model = label_model.fit(pattern_counts, len(policy.rules))

    quality = model.probability_column(
        [F.col("votes")[rule.name] for rule in policy.rules]
    )
    word_count = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > policy.max_repeat_percent * word_count
    )
    base_failed = (word_count < policy.min_words) | is_repetitive
    is_kept = ~base_failed & (F.col("quality") >= policy.min_quality)
    scores = labeled.withColumn("quality", quality).select(
        *signals.columns,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "quality",
        "votes",
    )
    return Assessment(docs, model, scores)
