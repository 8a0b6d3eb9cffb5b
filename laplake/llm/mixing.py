"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source's target gives each of its documents a fractional number of copies. Rounding those
independently would add sampling error to the total. Instead, fractional word mass is randomly
transferred between two documents at a time, preserving both the sum and each one's expectation,
until one is rounded up or down. The other, the residual, is paired with the next document. Small
blocks run in parallel and their residuals are tree-reduced, so a source may be of any size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from laplake.llm.rows import draw, add_duplicate_index, restore_rows_by_key, row_key
from laplake.operators.frames import union_by_name
from laplake.operators.joins import join_lookup
from laplake.operators.windows import row_number, with_blockwise_windows
from laplake.storage.scratch import materialize


def count_words(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^ \t-\r]+"))).cast("bigint")


def cycle_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in name order, nulls last."""
    sources = docs.select(col("source").isNull().alias("unnamed"), "source").distinct()
    partitioned = sources.repartitionByRange("unnamed", "source")
    partitioned = materialize(
        partitioned.withColumn("part", spark_partition_id()), "mix-names"
    )
    numbered = with_blockwise_windows(
        partitioned,
        [],
        ["unnamed", "source"],
        col("part"),
        rescan=True,
        place=row_number(),
    )
    weights = array(*[lit(float(weight)) for weight in pattern])
    weight_idx = ((col("place") - 1) % len(pattern)).cast("int")
    return numbered.select("source", weights[weight_idx].alias("weight"))


def _target_word_count(sources: DataFrame, share: float, max_copies: float) -> Column:
    """Compute each source's target word count: its weight times a common scale, up to its cap."""
    cap = col("source_size") * float(max_copies)
    scale = 0.0
    while True:
        is_capped = cap <= col("weight") * scale
        remaining_words = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_scale = sources.agg(try_divide(remaining_words, uncapped_weight)).first()[
            0
        ]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return least(cap, col("weight") * scale)
        scale = next_scale


def _pivotal_step(state: Column, newcomer: Column) -> Column:
    """Round either the residual or the next item, appending it to ``chosen`` if rounded up."""
    current = state["residual"]
    total = current["mass"] + newcomer["mass"]

    def make_state(residual: Column, mass: Column, chosen: Column) -> Column:
        return struct(
            residual.withField("mass", mass).alias("residual"), chosen.alias("chosen")
        )

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        with_receiver = array_append(state["chosen"], receiver["ticket"])
        rounded_up = make_state(donor, total - receiver["size"], with_receiver)
        rounded_down = make_state(receiver, total, state["chosen"])
        return when(total >= receiver["size"], rounded_up).otherwise(rounded_down)

    max_mass = least(current["size"], total)
    min_mass = total - least(newcomer["size"], total)
    current_receives = (
        newcomer["coin"] * (max_mass - min_mass) < current["mass"] - min_mass
    )
    return when(current_receives, transfer_mass(current, newcomer)).otherwise(
        transfer_mass(newcomer, current)
    )


def round_pivotally(items: DataFrame, leaves: int, fan_in: int, seed: int) -> DataFrame:
    """Run pivotal sampling and return the id (``ticket``) of each item that is rounded up.

    Each item has a ``mass`` of at most its ``size``, and starts in a leaf ``node`` of its
    ``stratum``, numbered below ``leaves``. A stratum's final residual is rounded to nearest, so the
    total size selected differs from the total mass by at most half of that item's size.
    """
    chosen = []
    while True:
        level = lit(len(chosen))
        item = struct(
            draw(lit(seed), lit("turn"), level, "ticket").alias("turn"),
            draw(lit(seed), lit("coin"), level, "ticket").alias("coin"),
            *("ticket", "size", "mass"),
        )
        queues = items.groupBy("stratum", "node").agg(
            sort_array(collect_list(item)).alias("queue")
        )
        initial_state = struct(
            col("queue")[0].alias("residual"),
            F.slice("queue.ticket", 1, 0).alias("chosen"),
        )
        final_state = aggregate(
            F.slice("queue", 2, size("queue")), initial_state, _pivotal_step
        )
        nodes = materialize(
            queues.select("stratum", "node", final_state.alias("end")), "mix-level"
        )
        chosen.append(nodes.select(explode("end.chosen").alias("ticket")))
        items = nodes.selectExpr(
            "stratum", f"node DIV {fan_in} AS node", "end.residual.*"
        )
        if leaves <= 1:
            return union_by_name(
                [*chosen, items.where("2 * mass >= size").select("ticket")]
            )
        leaves = math.ceil(leaves / fan_in)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    A budget of ``share`` times the corpus word count is allocated to each ``source`` by its
    ``weight`` in ``weights``. Each is capped at ``max_copies`` times its own word count, and the
    excess is redistributed. Output rows also have ``key``, ``doc_id``, ``source``, ``size`` in
    words, and the source's ``source_size`` and ``target``. A source's sampled word count is within
    half a document of its target.

    Null is treated as a regular source, and sources without a positive weight get no copies. Null
    and empty texts have no words and get no copies. Duplicate rows and rows with a null id are each
    sampled individually. Empty input gives no rows. The result depends only on the rows and ``seed``.
    """
    if share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError("need share >= 0, max_copies >= 1 and fan_in >= 2")
    # Wrap the source in a struct to get a null-safe join key.
    stratum = struct("source").alias("stratum")
    rows = docs.select(
        row_key(docs).alias("key"), stratum, count_words(col("text")).alias("size")
    )
    rows = add_duplicate_index(rows).select(
        struct("key", "repeat").alias("ticket"), "stratum", "size"
    )
    rows = materialize(rows, "mix-sizes")

    sizes = rows.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), ceil(count("*") / fan_in).alias("leaves")
    )
    weights = (
        weights.where("weight > 0")
        .groupBy(stratum)
        .agg(F.max("weight").alias("weight"))
    )
    sources = sizes.join(weights, "stratum", "left").fillna({"weight": 0})
    sources = materialize(sources, "mix-sources")
    targets = sources.withColumn(
        "target", _target_word_count(sources, share, max_copies)
    )
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    with_rates = join_lookup(rows, targets, ["stratum"]).withColumn("rate", rate)

    items = with_rates.where("rate % 1 > 0").withColumns(
        {
            "node": pmod(xxhash64(lit(seed), "ticket"), col("leaves")),
            "mass": col("rate") % 1 * col("size"),
        }
    )
    leaves = sources.agg(F.max("leaves")).first()[0] or 1
    rounded_up = round_pivotally(items, leaves, fan_in, seed).withColumn(
        "extra", lit(1)
    )
    copies = (floor("rate") + zeroifnull("extra")).cast("int")
    return with_rates.join(rounded_up, "ticket", "left").select(
        *(
            "ticket.key",
            "ticket.key.doc_id",
            "stratum.source",
            "size",
            "source_size",
            "target",
        ),
        copies.alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document by its number of ``copies`` in the plan from :func:`plan_mix`."""
    return restore_rows_by_key(
        docs, plan.select(explode(array_repeat("key", "copies")).alias("key"))
    )
