"""Dialogues seen through every participant's eyes, as chat training data.

For each participant the dialogue is rendered with that speaker as the assistant and all others as
named users. Only the assistant's own words are trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def perspectives(turns: DataFrame, narrator: str = "system") -> DataFrame:
    """One row per dialogue, participant and turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``. The result has
    ``conv_id``, ``perspective`` (the speaker who is the assistant), ``turn``, ``role``
    (``assistant``, ``user`` or ``system``), ``name`` (the speaker, for users), ``rendered``, and
    the masked part of it that is trained on: ``mask_start`` and ``mask_length`` in characters,
    length 0 for other speakers. Joined by turn, the rendered rows are the whole dialogue.

    The ``narrator`` is no participant and keeps its role. A null speaker is a user without a name
    and no participant; a null text is empty; repeated turns stay. A dialogue without participants
    has no perspective and no rows. Turns stay rows: a dialogue of any length needs no task for
    itself.
    """
    said = turns.select("conv_id", "turn", F.col("role").alias("speaker"), F.coalesce("text", F.lit("")).alias("text"))
    seen = said.where((F.col("speaker") != narrator)).select(F.col("conv_id").alias("seen_in"), F.col("speaker").alias("perspective")).distinct()
    role = F.when(F.col("speaker") == F.col("perspective"), "assistant").when(F.col("speaker") == narrator, "system").otherwise("user")
    views = said.join(seen, F.col("conv_id").eqNullSafe(F.col("seen_in"))).withColumn("role", role)
    views = views.withColumn("name", F.when(F.col("role") == "user", F.col("speaker"))) \
        .withColumn("head", F.concat(F.lit("<|"), "role", F.coalesce(F.concat(F.lit(" name="), "name"), F.lit("")), F.lit("|>\n")))
    own = F.col("role") == "assistant"
    return views.select("conv_id", "perspective", "turn", "role", "name",
                        F.concat("head", "text", F.lit("<|end|>\n")).alias("rendered"),
                        F.char_length("head").alias("mask_start"),
                        F.when(own, F.char_length("text") + len("<|end|>")).otherwise(0).alias("mask_length"))
