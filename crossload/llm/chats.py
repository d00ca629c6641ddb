"""Collapse of logged conversation snapshots, and rendering of what remains.

A chat that is logged after every turn leaves a series of conversations, each a prefix of the
next. Only the longest of each series is worth training on.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def number_turns(turns: DataFrame) -> DataFrame:
    """Numbers each conversation's turns from 1 and adds two rolling hashes of all turns so far.

    Rows that are equal in all four columns are one turn. Turns without a number come last; turns
    with the same number follow each other by role and text.
    """
    order = [F.col(c).asc_nulls_last() for c in ("turn", "role", "text")]
    so_far = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = (
        turns.select("conv_id", "turn", "role", "text")
        .distinct()
        .withColumn("at", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
    )
    named = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    return numbered.withColumns(
        {f"hash{k}": F.bit_xor(F.xxhash64(F.lit(k), "at", *named)).over(so_far) for k in (1, 2)}
    )


def maximal_conversations(numbered: DataFrame) -> DataFrame:
    """One row per conversation that is no other's beginning: conv_id, n_turns and n_logged equals.

    Of equal conversations the smallest conv_id stays.
    """
    state = ["at", "hash1", "hash2"]
    last = numbered.groupBy("conv_id").agg(F.max(F.struct(*state)).alias("end")).select("conv_id", "end.*")
    whole = last.groupBy(*state).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    ends = last.select("conv_id", F.col("at").alias("n_turns"))
    begun = (
        numbered.join(ends, numbered["conv_id"].eqNullSafe(ends["conv_id"]))
        .filter(F.col("at") < F.col("n_turns"))
        .select(*state)
        .distinct()
    )
    return whole.join(begun, state, "left_anti").select("conv_id", F.col("at").alias("n_turns"), "n_logged")


def render_turn(role: Column, text: Column) -> Column:
    """One turn between its markers.

    Markers inside the role or text get a backslash after their first character, one more than they
    have, so that no text can pass for a turn of its own and the original can be restored.
    """
    role, text = (F.regexp_replace(F.coalesce(c, F.lit("")), r"<(\\*\|im_(?:start|end)\|>)", r"<\\$1") for c in (role, text))
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def collapse_and_render(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, n_logged and the rendered text.

    turns has conv_id, turn, role and text; further columns are ignored. Rows without a conv_id
    form one conversation; a NULL role or text is rendered as empty. No rows give no rows.
    """
    numbered = number_turns(turns)
    kept = maximal_conversations(numbered).withColumnRenamed("conv_id", "kept_id")
    rows = numbered.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
    lines = F.array_sort(F.collect_list(F.struct("at", render_turn(F.col("role"), F.col("text")).alias("line"))))
    return rows.groupBy("conv_id", "n_turns", "n_logged").agg(
        F.array_join(F.transform(lines, lambda x: x["line"]), "").alias("text")
    )


def format_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All logged conversations, collapsed to their longest snapshots and rendered."""
    return collapse_and_render(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
