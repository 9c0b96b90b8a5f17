"""Training data and the statistics computed before fitting: vocabulary, medians and class weights.

Several models are usually trained on the same rows, such as one per validation fold or one per state. The
rows are therefore divided into numbered parts, and each model trains on its own subset of parts. All
subsets are profiled in the same passes, and each profile uses only the rows of its own subset.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.literals import array_literal, quoted
from aquagrade.models.histograms import pack_blocks
from aquagrade.operators.cleaning import get_existing_columns
from aquagrade.operators.encoding import MAX_CATEGORIES, Feature, Vocabulary
from aquagrade.operators.quantiles import QUARTILES, compute_exact_quantiles
from aquagrade.operators.reshape import unpivot_features
from aquagrade.operators.sampling import compute_balanced_class_weights
from aquagrade.runtime import collect_bounded, run_concurrently, persisted
from aquagrade.water import CATEGORIES, CLASSES, LABEL, MEASUREMENTS

PART_COLUMN = "part_no"
MAX_PART_CATEGORIES = 1_000_000

PartCounts = Mapping[int | None, Mapping[Feature, int]]


@dataclass(frozen=True)
class TrainingSet:
    """The parts that one model trains on, and their summary statistics."""

    parts: tuple[int, ...]
    features: tuple[Feature, ...]
    class_counts: tuple[int, ...]
    quartiles: Mapping[str, tuple[float, ...]]

    @property
    def n_rows(self) -> int:
        return sum(self.class_counts)

    @property
    def classes(self) -> tuple[int, ...]:
        """The classes with at least one row."""
        return tuple(label for label in CLASSES if self.class_counts[label])

    @cached_property
    def fills(self) -> dict[Feature, float]:
        """Imputation values: the median for each measurement and 0 for each indicator."""
        return {
            f: 0.0 if f.is_indicator else self.quartiles[f.column][1]
            for f in self.features
        }

    @cached_property
    def class_weights(self) -> tuple[float, ...]:
        return compute_balanced_class_weights(self.class_counts)

    def restricted_to(self, selected: Collection[Feature]) -> "TrainingSet":
        """Return a copy with only the selected features."""
        return replace(
            self,
            features=tuple(feature for feature in self.features if feature in selected),
        )

    def with_columns(self, columns: Sequence[str]) -> "TrainingSet":
        """Return a copy with only the features of `columns`, in the given column order."""
        return replace(
            self,
            features=tuple(
                f for column in columns for f in self.features if f.column == column
            ),
        )


@dataclass(frozen=True)
class TrainingData:
    """Labelled inputs with their part number, the training sets drawn from them, and a shared vocabulary.

    `blocks` holds the same rows packed for tree training. It is computed and cached on first use.
    """

    rows: DataFrame
    sets: tuple[TrainingSet, ...]
    vocabulary: Vocabulary
    blocks: DataFrame
    key: tuple[str, ...] = ()


def count_categories_by_part(
    rows: DataFrame, part: str, categories: Sequence[str] = CATEGORIES
) -> PartCounts:
    """Count rows per part and category, treating the label as a categorical column. `part` is a SQL expression."""
    categories = get_existing_columns(rows, categories)
    categories_df = rows.selectExpr(
        f"{part} AS {PART_COLUMN}",
        *map(quoted, categories),
        f"string({LABEL}) AS {LABEL}",
    )
    counts_df = (
        unpivot_features(categories_df, [*categories, LABEL], [PART_COLUMN])
        .groupBy(PART_COLUMN, "feature", "value")
        .count()
    )
    counts = defaultdict(dict)
    for part, column, value, n in collect_bounded(
        counts_df, MAX_PART_CATEGORIES, "categories in all parts"
    ):
        counts[part][Feature(column, value)] = n
    return counts


def _build_training_sets(
    rows: DataFrame,
    choices: Sequence[Sequence[int]],
    measurements: list[str],
    categories: list[str],
    counted: PartCounts | None,
) -> Iterator[TrainingSet]:
    sets_by_part = [[] for _ in range(max(map(max, choices)) + 1)]
    for set_idx, parts in enumerate(choices):
        for part in parts:
            sets_by_part[part].append(set_idx)
    set_indices = F.get(array_literal(sets_by_part, "array<array<int>>"), PART_COLUMN)
    counts, quartiles = run_concurrently(
        rows.sparkSession,
        [
            lambda: counted or count_categories_by_part(rows, PART_COLUMN, categories),
            lambda: compute_exact_quantiles(
                rows, measurements, QUARTILES, by=PART_COLUMN, pools=set_indices
            ),
        ],
    )
    for set_idx, parts in enumerate(choices):
        set_quartiles = quartiles.get(set_idx, {})
        indicators = [
            feature
            for part in parts
            for feature in counts[part]
            if feature.column != LABEL
        ]
        features = Vocabulary.in_order(
            [*map(Feature, set_quartiles), *indicators], measurements + categories
        ).features
        class_counts = tuple(
            sum(counts[p].get(Feature(LABEL, str(k)), 0) for p in parts)
            for k in CLASSES
        )
        yield TrainingSet(tuple(parts), features, class_counts, set_quartiles)


@contextmanager
def training_data(
    rows: DataFrame,
    part: str = "0",
    choices: Sequence[Sequence[int]] = ((0,),),
    measurements: Sequence[str] = MEASUREMENTS,
    categories: Sequence[str] = CATEGORIES,
    key: Sequence[str] = (),
    counted: PartCounts | None = None,
) -> Iterator[TrainingData]:
    """Profile labelled inputs for one model per subset of parts in `choices`; by default one model on all rows.

    `part` is a SQL expression for the zero-based part number. Cache `rows`, as it is read several times.
    A measurement that is entirely null in a training set is excluded from that set's features.
    Pass an existing `count_categories_by_part` result for the selected parts as `counted` to save a pass.
    """
    measurements = get_existing_columns(rows, measurements)
    categories = get_existing_columns(rows, categories)
    columns = measurements + categories
    rows = rows.selectExpr(
        *map(quoted, [*key, *columns]), LABEL, f"int({part}) AS {PART_COLUMN}"
    )
    training_sets = tuple(
        _build_training_sets(rows, choices, measurements, categories, counted)
    )
    if not any(training_set.n_rows for training_set in training_sets):
        raise ValueError("There are no rows to learn from")
    vocabulary = Vocabulary.in_order(
        (f for training_set in training_sets for f in training_set.features), columns
    )
    if max(len(vocabulary.codes), *map(max, choices)) > MAX_CATEGORIES:
        raise ValueError(f"Found more than {MAX_CATEGORIES:,} categories or parts")
    encoded_df = rows.select(
        vocabulary.coded_array(rows, LABEL, PART_COLUMN).alias("row")
    )
    with persisted(
        pack_blocks(encoded_df, len(vocabulary.columns) - len(vocabulary.categories))
    ) as blocks_df:
        yield TrainingData(rows, training_sets, vocabulary, blocks_df, tuple(key))
