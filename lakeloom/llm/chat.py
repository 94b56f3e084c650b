"""Chat formatting: one training text per participant of a dialogue.

Every participant is once the assistant, whose words are trained on. The others speak to it as
named users, and system turns stay what they are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

SYSTEM, ASSISTANT = "system", "assistant"

#: Name of the speaker of turns that have none.
UNKNOWN = "unknown"


def _head(role: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"))


def rotate_perspectives(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render each whole dialogue once for every participant.

    Returns ``conv_id``, ``assistant`` (the participant), ``text`` and ``mask``, an array of
    (``start``, ``length``) in characters of ``text`` that mark what the assistant says, with the
    end marker. Turns follow their number, ties by speaker and text; those without a number come
    last. A repeated row is one turn.

    A null text is empty, a null speaker is ``unknown``, and rows without a conversation are one
    conversation. A dialogue with only system turns has no participant and gives no row. Markers
    inside a text lose their bar, so that a text cannot end its own turn.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    rows = turns.select(
        F.col(conversation_column).alias("conv_id"),
        F.col(turn_column).alias("turn"),
        F.coalesce(F.col(speaker_column), F.lit(UNKNOWN)).alias("speaker"),
        F.concat(text, F.lit(END)).alias("body"),
    )
    # Dealt by conversation once; all that follows keeps to it.
    rows = rows.repartition("conv_id").distinct()

    # Where a body starts follows from running totals, so long dialogues take time in proportion to their length.
    named = F.concat(F.lit("user name="), F.col("speaker"))
    head = _head(F.when(F.col("speaker") == SYSTEM, F.lit(SYSTEM)).otherwise(named))
    order = [F.col("turn").asc_nulls_last(), F.col("speaker"), F.col("body")]
    so_far = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own_so_far = Window.partitionBy("conv_id", "speaker").orderBy(*order)
    shorter = F.length(named) - len(ASSISTANT)
    start = F.sum(F.length(head) + F.length("body")).over(so_far) - F.length("body") - shorter * F.row_number().over(own_so_far)
    pieces = rows.select(
        "conv_id", F.struct(F.row_number().over(so_far).alias("n"), "speaker", head.alias("head"), "body", start.cast("int").alias("start")).alias("piece")
    )

    dialogues = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    speakers = F.array_sort(F.array_distinct(F.filter(F.col("pieces.speaker"), lambda s: s != SYSTEM)))
    seen = dialogues.withColumn("assistant", F.explode(speakers))

    def own(piece: Column) -> Column:
        return piece["speaker"] == F.col("assistant")

    whole = F.transform("pieces", lambda p: F.concat(F.when(own(p), _head(F.lit(ASSISTANT))).otherwise(p["head"]), p["body"]))
    mask = F.transform(F.filter("pieces", own), lambda p: F.struct(p["start"].alias("start"), F.length(p["body"]).alias("length")))
    return seen.select("conv_id", "assistant", F.array_join(whole, "").alias("text"), mask.alias("mask"))
