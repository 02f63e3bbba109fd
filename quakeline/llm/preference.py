"""Format preference pairs for training: one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text around a turn: its role goes into the first part.
OPENING, CLOSING = "<|{}|>\n", "<|end|>\n"


def format_preferences(pairs: DataFrame, chosen_col: str, rejected_col: str, trained_role: str = "assistant") -> DataFrame:
    """Return ``pairs`` with both conversations replaced by their rendered parts.

    The two columns hold arrays of ``(role, text)`` turns. The longest run of equal turns
    at the start of both becomes ``prompt``, rendered once. What follows becomes
    ``chosen`` and ``rejected``: arrays of ``(text, trained)`` segments, in order, where
    ``trained`` is true for turns of ``trained_role`` and false for those to be masked.
    ``shared_turns`` counts the turns of the prompt.

    Equal conversations give two empty completions, and a conversation that the other one
    continues gives one. Conversations that differ from the start have an empty prompt. A
    null role or text renders as empty, and equals only null. A null conversation is
    empty. Other columns are kept; those named like a new one are replaced.
    """
    chosen, rejected = (F.coalesce(F.col(c), F.array().cast(pairs.schema[c].dataType)) for c in (chosen_col, rejected_col))
    equal = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b))
    shorter = F.least(F.size(chosen), F.size(rejected))
    first_difference = F.array_position(equal, False).cast("int")
    shared = F.when(first_difference > 0, F.least(first_difference - 1, shorter)).otherwise(shorter)
    made = pairs.select(F.struct("*").alias("row"), chosen.alias("chosen"), rejected.alias("rejected"), shared.alias("shared_turns"))

    def rest(turns: str) -> Column:
        after = F.slice(turns, F.col("shared_turns") + 1, F.greatest(F.size(turns), F.lit(1)))
        return F.transform(after, lambda t: F.struct(_render(t).alias("text"), F.coalesce(t["role"] == trained_role, F.lit(False)).alias("trained")))

    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("shared_turns")), _render), "")
    new = {"prompt": prompt, "chosen": rest("chosen"), "rejected": rest("rejected"), "shared_turns": F.col("shared_turns")}
    kept = [F.col("row").getField(c).alias(c) for c in pairs.columns if c not in {chosen_col, rejected_col, *new}]
    return made.select(*kept, *(value.alias(name) for name, value in new.items()))


def _render(turn: Column) -> Column:
    before, after = OPENING.split("{}")
    empty = F.lit("")
    return F.concat(F.lit(before), F.coalesce(turn["role"], empty), F.lit(after), F.coalesce(turn["text"], empty), F.lit(CLOSING))
