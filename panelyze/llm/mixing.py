"""Mixing of sources to target weights by capped water-filling.

Every source wants a share of the mix in proportion to its weight, but none may be
repeated more than a maximum number of times. Sources that would be are clamped
there, and what they cannot give goes to the others by weight. A source's rate then
says how often its documents come: whole repetitions for all of them, and one more
for a seeded sample that stands for the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelyze.llm.numbering import numbered
from panelyze.llm.storage import free_name, stored
from panelyze.sources.tables import read_table

WEIGHTS = (5, 2, 1)  # of the sources in code point order, repeating
MAX_EPOCHS = 3
SEED = 17
GOLDEN = 0.6180339887498949
PHASES = 12  # starting points tried for a source's fractional sample
CELLS = 64  # parts in which documents of one source and like size are numbered
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MAX_EPOCHS) -> DataFrame:
    """source, source_size and target of every source; `sizes` has source and size.

    With sources in order of how soon they fill up, filling the first k to their caps
    leaves the level (rest of the mix) / (weights of the others). That level rises as
    long as clamping is due and falls after, so its maximum is the feasible one. The
    windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")))
    cap = F.col("source_size") * epochs
    filling = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, others = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    levels = totals.withColumn("level", rest / F.sum("weight").over(others))
    target = F.least(cap.cast("double"), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def _copies(rate: Column, number: Column, phase: Column) -> Column:
    """Repetitions of the document with this number among its source's: the whole part
    of the rate, and one more for those whose multiple of the golden ratio ends below
    the rest of it. Such multiples spread evenly over every stretch of numbers."""
    turn = number * GOLDEN + phase
    return (F.floor(rate) + F.when(turn - F.floor(turn) < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MAX_EPOCHS, seed: int = SEED,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per document: doc_id, size (its words), source_size, target (its
    source's), taken (words that the mix takes of it) and copies (how often it comes).

    Documents are sampled evenly in order of size, so a sample has its share of long
    and short ones. Of several seeded starting points, a source takes the one
    whose words come closest to its target. Null texts count as empty, a null source is
    a source of its own, and other columns are ignored.
    """
    words = F.regexp_count(F.col(text_column), F.lit(WORD))
    sizes = documents.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                             F.coalesce(words, F.lit(0)).cast("long").alias("size"))
    scale = F.floor(F.log2(F.col("size") + 1.0) * 8)
    cell = scale * CELLS + F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(CELLS))
    rows = stored(numbered(sizes.withColumn("cell", cell), "source", "cell",
                           [F.col("size"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")], "number"), "mix-sizes")
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    phases = F.transform(F.sequence(F.lit(1), F.lit(PHASES)), lambda i: start + i / PHASES)
    tried = stored(source_targets(rows, weights, epochs).select(
        F.col("source").alias("name"), "source_size", "target", F.explode(phases).alias("phase"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate")), "mix-targets")
    copies = _copies(F.col("rate"), F.col("number"), F.col("phase"))
    same = F.col("source").eqNullSafe(F.col("name"))
    words = rows.join(tried, same).groupBy("name", "source_size", "target", "rate", "phase").agg(F.sum(F.col("size") * copies).alias("words"))
    nearest = F.min_by("phase", F.struct(F.abs(F.col("words") - F.col("target")), "phase")).alias("phase")
    chosen = stored(words.groupBy("name", "source_size", "target", "rate").agg(nearest), "mix-phases")
    mixed = rows.join(chosen, same).withColumn("copies", copies)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def repeated(documents: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents as often as the mix takes them, with their own columns. Rows that
    share an id come equally often."""
    mixed, copies, time = (free_name(documents, name) for name in ("_mixed_id", "_copies", "_time"))
    taken = mix.groupBy(F.col("doc_id").alias(mixed)).agg(F.max("copies").alias(copies))
    joined = documents.join(taken, F.col(id_column).eqNullSafe(F.col(mixed)))
    times = F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int")))
    return joined.withColumn(time, times).select(*documents.columns)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mix_sources(read_table(spark, source_dir, "documents"))
