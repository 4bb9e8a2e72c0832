"""Mix data sources according to target weights that vary during training.

A *schedule* gives each ``source`` an array of ``weights`` at evenly spaced knots from the start to
the end of training, with linear interpolation between them. Its integral determines the source's
target, and its cumulative integral is the source's demand for words over time. Each source supplies
its documents in the same shuffled order every epoch. Solving *demand = cumulative words supplied*
for time gives a document's scheduled time, and the total demand of all sources at that time is its
position in the mix.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from dimweave.llm.corpus import (
    WORD_PATTERN,
    doc_id,
    let,
    store,
    text_or_empty,
    row_as_struct,
)
from dimweave.plans.sizing import estimate_input_bytes

_SLICE_BYTES = 32 << 20
_FEWEST_SLICE_BITS, _MOST_SLICE_BITS = 9, 22


@dataclass(frozen=True)
class MixBudget:
    """Size limits for the mix: a ``share`` of all words, and at most ``max_epochs`` per source."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def place_documents(
    docs: DataFrame, schedule_df: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Compute how many times each document is sampled and its positions in the mix.

    Targets are proportional to the integrals of the weights. If a source cannot meet its target
    within ``max_epochs``, the shortfall is redistributed proportionally among the others. Documents
    are never split, so a source misses its target by at most half a document.

    ``schedule_df`` must have one row per source, each with the same number of weights (at least
    two). Null is treated as a regular source. Unscheduled sources and texts without words are never
    sampled. Duplicate rows are adjacent in their source's order; apart from their relative order,
    the result depends only on the rows and the seed. Empty input gives empty output, and other
    columns are ignored.

    Returns one row per input row with ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target``, ``taken`` and ``positions``: the document's approximate word offset in the mix for
    each epoch that includes it.
    """
    placements_df = _compute_placements(
        docs, struct(doc_id(), "source").alias("row"), schedule_df, budget
    )
    sampled_words = (col("size") * size("positions")).alias("taken")
    return placements_df.select(
        "row.*", "size", "source_size", "target", sampled_words, "positions"
    )


def mix_documents(
    docs: DataFrame, schedule_df: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Build the mix described by :func:`place_documents`, range-sorted into training order.

    Returns one row per sampled occurrence of a document, with the columns of ``docs`` followed by
    ``epoch`` and ``position``, which replace any existing columns with those names.
    """
    placements_df = _compute_placements(
        docs.drop("epoch", "position"), row_as_struct(), schedule_df, budget
    )
    exploded_df = placements_df.select(
        "row", posexplode("positions").alias("epoch", "position")
    )
    return exploded_df.select("row.*", "epoch", "position").orderBy(
        "position", "doc_id", "epoch"
    )


def _compute_placements(
    docs: DataFrame, passthrough_col: Column, schedule_df: DataFrame, budget: MixBudget
) -> DataFrame:
    """Compute positions, with running totals per hash slice so no task processes a whole source."""
    slices_needed = estimate_input_bytes(docs) // _SLICE_BYTES
    slice_bits = min(
        max(slices_needed.bit_length(), _FEWEST_SLICE_BITS), _MOST_SLICE_BITS
    )
    sized_df = docs.select(
        passthrough_col,
        _source_key(),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        xxhash64(lit(budget.seed), doc_id(), text_or_empty()).alias("draw"),
    ).withColumn("slice", shiftright("draw", 64 - slice_bits))

    slices_df = store(
        sized_df.groupBy("key", "slice").agg(F.sum("size").alias("words")), "slices"
    )
    sources_df = slices_df.groupBy("key").agg(F.sum("words").alias("source_size"))
    demands_df = store(
        _compute_source_demands(sources_df, schedule_df, budget), "demands"
    )
    slice_offset = _exclusive_running_sum(
        "words", Window.partitionBy("key").orderBy("slice")
    )
    slices_df = slices_df.withColumn("before_slice", slice_offset).join(
        demands_df, "key"
    )

    slice_window = Window.partitionBy("key", "slice").orderBy("draw", "size")
    midpoint = (
        col("before_slice")
        + _exclusive_running_sum("size", slice_window)
        + col("size") / 2
    )
    placements_df = sized_df.join(slices_df, ["key", "slice"]).withColumn(
        "middle", midpoint
    )
    epochs = sequence(lit(0), lit(budget.max_epochs - 1))
    word_offsets = transform(
        epochs, lambda epoch: epoch * col("source_size") + col("middle")
    )
    sampled_offsets = F.filter(
        word_offsets, lambda words: (words < col("target")) & (col("size") > 0)
    )
    total_rates = _sum_rates(demands_df)
    positions = transform(
        sampled_offsets,
        lambda words: let(
            _time_at_demand(col("rates"), words),
            lambda time: _demand_at(total_rates, time),
        ),
    )
    return placements_df.withColumn("positions", positions)


def _source_key() -> Column:
    """Build a non-null join key from ``source``."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("")).alias(
        "key"
    )


def _exclusive_running_sum(column: str | Column, window) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_window), lit(0))


def _compute_source_demands(
    sources_df: DataFrame, schedule_df: DataFrame, budget: MixBudget
) -> DataFrame:
    """Compute each source's ``target`` and scale its weights to ``rates`` that integrate to it.

    Uses water-filling: sources are exhausted in ascending order of capacity per unit of weight.
    Assuming the first k are exhausted gives a candidate level (words per unit of weight) for the
    rest, and the true level is the maximum of these candidates.
    """
    weights_df = schedule_df.select(_source_key(), col("weights").cast("array<double>"))
    _validate_schedule(weights_df)
    area = coalesce(_integrate_rates(col("weights"), size("weights") - 1), lit(0.0))
    weighted_df = sources_df.join(weights_df, "key", "left").withColumn("area", area)
    capacity = when(col("area") > 0, col("source_size") * budget.max_epochs).otherwise(
        0
    )
    exhaustion_window = Window.orderBy(try_divide(capacity, "area"), "key")
    full_window = exhaustion_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(
        full_window
    ) * budget.share - _exclusive_running_sum(capacity, exhaustion_window)
    remaining_area = F.sum("area").over(full_window) - _exclusive_running_sum(
        "area", exhaustion_window
    )
    levels_df = weighted_df.withColumn(
        "level", try_divide(remaining_words, remaining_area)
    )
    target = least(
        capacity.cast("double"), F.max("level").over(full_window) * col("area")
    )
    rates = transform(
        "weights", lambda weight: try_divide(weight * col("target"), "area")
    )
    targets_df = levels_df.withColumn("target", target)
    return targets_df.select("key", "source_size", "target", rates.alias("rates"))


def _validate_schedule(weights_df: DataFrame) -> None:
    n_knots = coalesce(size("weights"), lit(0))
    has_valid_weights = forall(
        "weights", lambda weight: coalesce(weight >= 0, lit(False))
    )
    is_invalid_df = weights_df.agg(
        (count("*") > count_distinct("key"))
        | (F.min(n_knots) < greatest(F.max(n_knots), lit(2)))
        | ~bool_and(has_valid_weights)
    )
    if is_invalid_df.first()[0]:
        raise ValueError(
            "a schedule needs one row per source, each with the same number of weights,"
            " at least two and none negative"
        )


def _sum_rates(demands_df: DataFrame) -> Column:
    """Sum the rates across all sources into an array literal with one value per knot."""
    rates = (
        demands_df.select(posexplode("rates"))
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    )
    return lit([rate or 0.0 for _, rate in sorted(rates)] or [0.0, 0.0])


def _integrate_rates(rates: Column, n_segments: Column) -> Column:
    """Integrate ``rates`` over the first ``n_segments`` unit intervals by the trapezoidal rule."""
    total = aggregate(
        F.slice(rates, 1, n_segments + 1), lit(0.0), lambda acc, rate: acc + rate
    )
    return total - (get(rates, 0) + get(rates, n_segments)) / 2


def _demand_at(rates: Column, time: Column) -> Column:
    segment = least(floor(time), size(rates) - 2).cast("int")
    rate = get(rates, segment)
    fraction = time - segment
    return _integrate_rates(rates, segment) + fraction * (
        rate + fraction * (get(rates, segment + 1) - rate) / 2
    )


def _time_at_demand(rates: Column, words: Column) -> Column:
    """Invert :func:`_demand_at`: find the segment, then solve its quadratic equation."""

    def solve_segment(segment: Column) -> Column:
        rate = get(rates, segment)
        remaining_words = words - _integrate_rates(rates, segment)
        slope = get(rates, segment + 1) - rate
        sqrt_discriminant = sqrt(
            greatest(rate * rate + 2 * remaining_words * slope, lit(0))
        )
        return segment + least(
            try_divide(2 * remaining_words, rate + sqrt_discriminant), lit(1.0)
        )

    started_segments = F.filter(
        sequence(lit(0), size(rates) - 2), lambda i: _integrate_rates(rates, i) < words
    )
    return let(array_max(started_segments), solve_segment)
