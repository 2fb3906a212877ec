"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated once per epoch and split into blocks of equal
word count. The van der Corput sequence, mapped through the sources' cumulative weights, assigns a
source to every slot of the mix, and a source's n-th slot gets its n-th block. Every contiguous range of
slots therefore approximates the target proportions, and the whole mix matches them exactly.

Neither the number nor the size of sources is assumed to be small: positions are computed with range
partitioning, and slot ranks are computed arithmetically.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    every,
    explode,
    getbit,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from tastemill.functions.evaluation import let, once
from tastemill.llm.corpus import deduplicate_by_id, row_struct, row_struct_with_text
from tastemill.llm.expressions import SPACE, WORD, matches, text_or_empty
from tastemill.operators.joins import JoinSide
from tastemill.operators.ordering import with_running_totals
from tastemill.sources.scratch import stage

_CELLS_PER_JOIN_KEY = 256


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    ``weights`` is either a mapping by source name, where unlisted sources get weight 0, or a sequence cycled over
    the sources in code point order, nulls last. The mix has ``volume`` times the corpus's word count. Each source
    is capped at ``epochs`` times its own word count; any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, int] | Sequence[int]
    volume: float = 1.0
    epochs: int = 1
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or any(
            weight < 0 or weight != int(weight) for weight in weights
        ):
            raise ValueError("weights must be whole numbers that are not negative")
        if self.volume < 0 or self.epochs < 1 or self.block_words < 1:
            raise ValueError(
                "the volume must not be negative, and epochs and block_words must be positive"
            )

    def weight(self, source: Column, source_idx: Column) -> Column:
        if isinstance(self.weights, Mapping):
            cases = (
                when(source.eqNullSafe(name), weight)
                for name, weight in self.weights.items()
            )
            return coalesce(*cases, lit(0)).cast("bigint")
        return lit(list(self.weights))[
            (source_idx % len(self.weights)).cast("int")
        ].cast("bigint")


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. Each row of ``pieces`` assigns ``n_words`` of a document to an ``offset`` within a ``slot``."""

    docs: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source``, ``source_size``, source ``target`` and words ``taken``."""
        words_used = self.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        sizes = self.sizes.select("doc_id", "size", "source", "source_size", "target")
        return sizes.join(words_used, "doc_id", "left").fillna({"taken": 0})

    def texts(self) -> DataFrame:
        """Return the mixed corpus: one row per piece, with its document's columns and its slice of the text.

        Sorting by ``slot`` and ``offset`` gives the training stream. These two columns, along with ``epoch``,
        ``first_word`` and ``n_words``, overwrite input columns with the same names.
        """
        position_cols = ["slot", "offset", "epoch", "first_word", "n_words"]
        pieces_by_doc = self.pieces.groupBy("doc_id").agg(
            collect_list(struct(*position_cols)).alias("pieces"),
            every(col("n_words") == col("size")).alias("whole"),
        )

        def add_piece_text(words: Column, piece: Column) -> Column:
            piece_text = array_join(
                F.slice(words, piece["first_word"] + 1, piece["n_words"]), ""
            )
            return piece.withField("text", coalesce(piece_text, col("row.text")))

        spaced_words = when(
            ~col("whole"), matches(col("row.text"), f"(?:^{SPACE}++)?{WORD}{SPACE}*")
        )
        with_texts = let(
            spaced_words,
            lambda words: transform(
                "pieces", lambda piece: add_piece_text(words, piece)
            ),
        )
        pieces = self.docs.select("doc_id", row_struct()).join(
            pieces_by_doc.hint("shuffle_hash"), "doc_id"
        )
        row = row_struct_with_text(self.docs, col("text"))
        for name in position_cols:
            row = row.withField(name, col(name))
        return (
            pieces.select("row", inline(with_texts))
            .select(once(row).alias("row"))
            .select("row.*")
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of documents by their ``source`` column.

    Each source contributes its target, rounded to the nearest word; only its last block can be partial.
    Documents with a null source form one source. Documents without words are never selected. Documents are
    deduplicated with :func:`deduplicate_by_id`. Empty input produces an empty mix. The plan depends on ids,
    sizes and the seed, but not on input partitioning.
    """
    docs = deduplicate_by_id(docs)
    # Unlike the source column, this join key is never null and sorts the null source last.
    source_key = coalesce(concat(lit("+"), "source"), lit("~")).alias("source_key")
    sizes = stage(
        docs.select(
            "doc_id",
            "source",
            source_key,
            F.size(matches(text_or_empty())).cast("bigint").alias("size"),
        )
    )
    sources = JoinSide.of(
        _with_cumulative_blocks(_compute_targets(sizes, config), config)
    )
    sizes = sources.onto(sizes, "source_key", skewed=True)
    pieces = _split_into_blocks(sizes, config).join(
        schedule_slots(sources.rows), ["source_key", "block"]
    )
    return MixPlan(docs, sizes, pieces.drop("source_key"))


def schedule_slots(sources: DataFrame) -> DataFrame:
    """Return every 0-based ``slot`` with its ``source_key`` and ``block``, its rank among that source's slots.

    The unit interval is split into ``2 ** bits`` equal cells, and each source is assigned the range
    ``[first_cell, end_cell)``. The first ``2 ** bits`` van der Corput points visit each cell once; points
    in unassigned cells are skipped.
    """
    n_cells = sources.agg(F.max("end_cell")).first()[0] or 0
    bits = max(n_cells - 1, 1).bit_length()
    point = sum(
        shiftleft(getbit("id", lit(bit)).cast("bigint"), bits - 1 - bit)
        for bit in range(bits)
    )
    cell = col("cell")
    first = col("first_cell")
    end = col("end_cell")
    points = (
        sources.sparkSession.range(2**bits)
        .select(once(point).alias("cell"))
        .filter(cell < n_cells)
    )

    buckets = sequence(
        _int_div(first, _CELLS_PER_JOIN_KEY), _int_div(end - 1, _CELLS_PER_JOIN_KEY)
    )
    source_buckets = sources.filter(end > first).select(
        "source_key", first, end, explode(buckets).alias("stretch")
    )
    joined = points.withColumn("stretch", _int_div(cell, _CELLS_PER_JOIN_KEY)).join(
        source_buckets.hint("shuffle_hash"), "stretch"
    )

    def count_earlier_points_below(bound: Column) -> Column:
        # Each set bit of a cell corresponds to a run of earlier points, evenly spaced 2 ** (bit + 1) cells apart.
        def count_in_run(bit: int) -> Column:
            return shiftright(bound - cell % 2**bit + (2 ** (bit + 1) - 1), bit + 1)

        return sum(getbit(cell, lit(bit)) * count_in_run(bit) for bit in range(bits))

    return joined.filter((cell >= first) & (cell < end)).select(
        count_earlier_points_below(lit(n_cells)).alias("slot"),
        "source_key",
        (count_earlier_points_below(end) - count_earlier_points_below(first)).alias(
            "block"
        ),
    )


def _compute_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` by water-filling: its weight times a common scale, capped at its capacity."""
    size = col("source_size")
    weight = col("weight")
    capacity = size * config.epochs
    totals = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = with_running_totals(
        totals, ["source_key"], place=lit(1), words=size
    ).select(
        "source_key",
        size,
        (col("words") - size).alias("words_before"),
        config.weight(col("source"), col("place") - 1).alias("weight"),
    )
    total_words, total_weight = (
        value or 0 for value in sources.agg(F.sum(size), F.sum(weight)).first()
    )

    # Sources saturate in this order. The scale rises while all preceding sources are saturated, then falls.
    weighted = sources.filter(weight > 0)
    cumulative = with_running_totals(
        weighted, [capacity / weight, "source_key"], filled=capacity, spent=weight
    )
    remaining_words = config.volume * total_words - (col("filled") - capacity)
    scale = (
        cumulative.agg(
            F.max(remaining_words / (total_weight - col("spent") + weight))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn("target", least(capacity.cast("double"), weight * scale))


def _with_cumulative_blocks(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's word ``quota`` and its cumulative block range ``[first_cell, end_cell)``."""
    sources = sources.withColumn("quota", F.round("target").cast("bigint"))
    n_blocks = _int_div(col("quota") + config.block_words - 1, config.block_words)
    cumulative = with_running_totals(sources, ["source_key"], end_cell=n_blocks)
    return cumulative.withColumn("first_cell", col("end_cell") - n_blocks)


def _split_into_blocks(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Split documents into the pieces that make up each ``block`` of each source."""
    block_size = config.block_words
    size = col("size")
    epoch = col("epoch")
    doc_epochs = sizes.withColumn(
        "epoch", explode(sequence(lit(0), lit(config.epochs - 1)))
    ).filter(size > 0)
    sort_keys = [
        "source_key",
        epoch,
        xxhash64(lit(config.seed), epoch, "doc_id"),
        "doc_id",
    ]
    cumulative = with_running_totals(doc_epochs, sort_keys, reach=size)

    start = col("reach") - size - col("words_before") * config.epochs
    end = least(start + size, col("quota"))
    overlapping_blocks = explode(
        sequence(_int_div(start, block_size), _int_div(end - 1, block_size))
    )
    block_start = col("block") * block_size
    piece_start = greatest(start, block_start)
    pieces = cumulative.filter(start < end).withColumn("block", overlapping_blocks)
    return pieces.select(
        *("source_key", "source", "block", "doc_id", "size", "epoch"),
        (piece_start - block_start).cast("int").alias("offset"),
        (piece_start - start).cast("int").alias("first_word"),
        (least(end, block_start + block_size) - piece_start)
        .cast("int")
        .alias("n_words"),
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
