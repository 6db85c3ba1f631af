"""Chat transcripts for training, with DataFrame functions only.

Logs often hold a conversation several times, as snapshots of its first turns.
Rolling hashes of turn prefixes find conversations that only begin a longer one;
the longest ones stay and are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.storage import Stage

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that are not the beginning of a longer one.

    turns needs conv_id (long), turn, role and text. Of conversations with equal
    turns the smallest conv_id stays.
    """
    stage = Stage(turns.sparkSession, "conversations")
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = _turns(turns).withColumn("place", F.row_number().over(ordered))
    spoken = [F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")), F.col("place")]
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    # Each turn is hashed with its place; the exclusive or of the first k is the hash of that prefix.
    rolling = [F.bit_xor(F.xxhash64(F.lit(salt), *spoken)).over(so_far).alias(f"h{salt}") for salt in (1, 2)]
    length = F.count("*").over(Window.partitionBy("conv_id"))
    prefixes = stage.keep(numbered.select("conv_id", "place", length.alias("turns"), *rolling), "prefixes")
    key = ["place", "h1", "h2"]
    whole = prefixes.where("place = turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.where("place < turns").select(*key).distinct()
    return whole.join(begun, key, "left_anti").select("conv_id")


def _turns(turns: DataFrame) -> DataFrame:
    return turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()


def format_conversations(turns: DataFrame) -> DataFrame:
    """The maximal conversations as chat text: conv_id, n_turns and text.

    Repeated rows count once; turns of equal number follow by role and text. A
    null role is written as `user`, a null text as an empty turn. Turn markers
    inside a text are broken up, so nobody can forge a turn. Rows without
    conv_id are left out.
    """
    own = _turns(turns).join(maximal_conversations(turns), "conv_id", "left_semi")
    said = F.struct("turn", "role", "text")
    gathered = own.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("said"))

    def render(turn):
        text = F.coalesce(turn["text"], F.lit(""))
        for mark in (TURN_START, TURN_END):
            text = F.replace(text, F.lit(mark), F.lit(mark.replace("|", " | ")))
        return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"), text, F.lit(TURN_END + "\n"))

    return gathered.select("conv_id", F.size("said").alias("n_turns"), F.array_join(F.transform("said", render), "").alias("text"))
