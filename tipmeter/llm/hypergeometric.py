"""Sampling of random contingency tables with fixed margins, using only Spark expressions."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.llm.expressions import let, total, uniform, with_computed_columns

# Values further from the mean have a probability below the resolution of a 53-bit random number.
_MAX_STD_DEVIATIONS = 10
_MARGIN = 25

_KINDS_PER_GROUP = 256

# Below this many draws, task startup overhead exceeds the run time.
_DRAWS_PER_TASK = 4096
_MAX_TASKS_PER_CORE = 4


def hypergeometric(
    successes: Column, population: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of the `successes` appear in `draws` items taken without replacement.

    Uses weighted reservoir sampling in one pass over the support: each value's weight is derived
    from the previous one, and the value is selected with probability weight / cumulative weight.
    The result is deterministic for a given `key`.
    """
    failures = population - successes
    size = F.greatest(population, F.lit(2)).cast("double")
    mean = draws * (successes / size)
    half_width = (
        _MAX_STD_DEVIATIONS
        * F.sqrt(mean * (failures / size) * (size - draws) / (size - 1))
        + _MARGIN
    )
    lower_bound = F.greatest(F.lit(0), draws - failures, F.floor(mean - half_width))
    upper_bound = F.least(draws, successes, F.ceil(mean + half_width))

    def make_state(weight: Column, total_weight: Column, choice: Column) -> Column:
        return F.struct(
            weight.alias("weight"),
            total_weight.alias("weights"),
            choice.alias("choice"),
        )

    def step(seed: Column, state: Column, value: Column) -> Column:
        total_weight = state["weights"] + state["weight"]
        is_selected = uniform(seed, value) * total_weight < state["weight"]
        ratio = (
            (successes - value)
            / (value + 1)
            * ((draws - value) / (failures - draws + value + 1))
        )
        return make_state(
            state["weight"] * ratio,
            total_weight,
            F.when(is_selected, value).otherwise(state["choice"]),
        )

    support = F.sequence(lower_bound, upper_bound)
    initial_state = make_state(F.lit(1.0), F.lit(0.0), lower_bound)
    return let(
        key, lambda seed: F.aggregate(support, initial_state, partial(step, seed))
    )["choice"]


def multivariate_hypergeometric(counts: Column, draws: Column, key: Column) -> Column:
    """Sample per-category counts for `draws` items taken without replacement from `counts`.

    Draws are allocated across groups of categories first and then within each group, so the
    accumulator array, which grows by one category per step, stays short.
    """

    def sample_groups(groups: Column) -> Column:
        def sample_group(group_draws: Column, index: Column) -> Column:
            return _draw_sequentially(
                groups[index], group_draws, F.xxhash64(key, F.lit("group"), index)
            )

        draws_per_group = _draw_sequentially(
            F.transform(groups, lambda group: total(group)), draws, key
        )
        return F.flatten(F.transform(draws_per_group, sample_group))

    group_starts = F.sequence(
        F.lit(1), F.greatest(F.size(counts), F.lit(1)), F.lit(_KINDS_PER_GROUP)
    )
    return let(
        F.transform(
            group_starts, lambda start: F.slice(counts, start, _KINDS_PER_GROUP)
        ),
        sample_groups,
    )


def _draw_sequentially(counts: Column, draws: Column, key: Column) -> Column:
    def make_state(population: Column, remaining: Column, samples: Column) -> Column:
        return F.struct(
            population.alias("population"),
            remaining.alias("draws"),
            samples.alias("taken"),
        )

    def step(state: Column, count: Column) -> Column:
        population = state["population"]
        remaining = state["draws"]
        samples = state["taken"]
        return let(
            hypergeometric(
                count, population, remaining, F.xxhash64(key, F.size(samples))
            ),
            lambda drawn: make_state(
                population - count, remaining - drawn, F.concat(samples, F.array(drawn))
            ),
        )

    initial_state = make_state(
        total(counts), draws.cast("long"), F.array().cast("array<long>")
    )
    return F.aggregate(counts, initial_state, step, lambda state: state["taken"])


def target_row_offset(target: Column, num_rows: int, num_targets: int) -> Column:
    """Return the number of rows before `target`, with the remainder going to the first targets."""
    return target.cast("long") * (num_rows // num_targets) + F.least(
        target, F.lit(num_rows % num_targets)
    )


def sample_communication_matrix(
    sources_df: DataFrame, num_rows: int, num_targets: int, seed: int
) -> DataFrame:
    """Sample how many rows each `source` sends to each `target` in a uniform random shuffle.

    `sources_df` is a bounded table with one `count` per `source`. The target range is bisected
    recursively, and each half samples its rows from those of its parent range. The task count
    doubles at each level until the cluster is saturated, and does not affect the matrix. Based on
    Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (SPAA 2003).
    """
    source_counts = F.sort_array(F.collect_list(F.struct("source", "count"))).alias(
        "listed"
    )
    ranges_df = sources_df.agg(source_counts).select(
        F.lit(0).alias("low"),
        F.lit(num_targets).alias("high"),
        F.col("listed.source").alias("sources"),
        F.col("listed.count").alias("counts"),
    )
    low, high, counts, drawn = map(F.col, ("low", "high", "counts", "drawn"))
    middle = F.shiftright(low + high + 1, 1)
    draws = target_row_offset(middle, num_rows, num_targets) - target_row_offset(
        low, num_rows, num_targets
    )
    sample_expr = multivariate_hypergeometric(
        counts, draws, F.xxhash64(F.lit(seed), low, high)
    )

    def make_range(start: Column, end: Column, range_counts: Column) -> Column:
        return F.struct(
            start.alias("low"), end.alias("high"), range_counts.alias("counts")
        )

    halves = F.array(
        make_range(low, middle, drawn),
        make_range(middle, high, F.zip_with(counts, drawn, lambda a, b: a - b)),
    )
    max_tasks = (
        _MAX_TASKS_PER_CORE * sources_df.sparkSession.sparkContext.defaultParallelism
    )
    for level in range((num_targets - 1).bit_length()):
        num_tasks = min(
            1 << level, (num_targets << level) // _DRAWS_PER_TASK, max_tasks
        )
        if num_tasks > 1:
            # Fix the partition count, as the ranges are so small that AQE would coalesce them.
            partition_id = F.floor((low + high) / (2 * num_targets) * num_tasks).cast(
                "int"
            )
            ranges_df = ranges_df.repartitionById(num_tasks, partition_id)
        ranges_df = with_computed_columns(ranges_df, drawn=sample_expr)
        ranges_df = ranges_df.select("sources", F.inline(halves)).where(low < high)
    cells = F.arrays_zip(F.col("sources").alias("source"), counts.alias("count"))
    return ranges_df.select(low.alias("target"), F.inline(cells))
