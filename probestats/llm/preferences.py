"""Format pairs of a preferred and a rejected conversation for preference training.

Turns that both conversations share from the start on are rendered once, as the
prompt. From the first difference on each conversation is a completion. Results
have a row per turn, so a conversation of any length stays spread over tasks;
read in ``part, turn, rendered`` order the rows are the text to train on.
:func:`training_records` joins them to one record for each pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _header(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Render both tables of turns (``pair_id, turn, role, text``) as ``pair_id, part, turn, rendered, loss_from``.

    ``part`` is prompt, chosen or rejected. Training learns ``rendered`` from character ``loss_from`` on: the words of
    an assistant in a completion. It is null where nothing is learnt. ``<|`` inside a text becomes ``<\\|``, so no text
    can begin a turn. Exact repeats of a turn count once. Different versions of a turn all stay and follow each other in
    the order of ``rendered``. A null text is empty, a null role is "unknown", and turns without a pair id or number form
    a pair or come first. A pair with one conversation only has no prompt, and a pair of equal ones nothing else.
    """
    header = _header(F.col("role"))
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("<\\|"))

    def side(turns: DataFrame, name: str) -> DataFrame:
        return turns.select("pair_id", "turn", F.concat(header, text, F.lit("\n")).alias("rendered"),
                            F.when(F.col("role") == "assistant", F.length(header)).alias("loss_from"),
                            *[F.lit(s == name).alias(f"_{s}") for s in ("chosen", "rejected")])

    turns = (side(chosen, "chosen").unionByName(side(rejected, "rejected")).groupBy("pair_id", "turn", "rendered", "loss_from")
             .agg(*[F.max(f"_{s}").alias(f"_{s}") for s in ("chosen", "rejected")]))
    # Both conversations are in the same order, so they are equal up to the first turn that only one of them has.
    place = F.struct(F.col("turn").isNotNull(), "turn", "rendered", "loss_from")
    parting = (turns.where(F.col("_chosen") != F.col("_rejected")).groupBy(F.col("pair_id").alias("_pair"))
               .agg(F.min(place).alias("_parting")))
    parts = F.when(F.col("_parting").isNull() | (place < F.col("_parting")), F.array(F.lit("prompt"))).otherwise(
        F.array_compact(F.array(*[F.when(F.col(f"_{s}"), s) for s in ("chosen", "rejected")])))
    return (turns.join(parting, turns["pair_id"].eqNullSafe(parting["_pair"]), "left")
            .select("pair_id", F.explode(parts).alias("part"), "turn", "rendered", "loss_from")
            .withColumn("loss_from", F.when(F.col("part") != "prompt", F.col("loss_from"))))


def training_records(formatted: DataFrame, max_turns: int = 10_000) -> DataFrame:
    """One record for each pair: ``pair_id, prompt, chosen, rejected, chosen_spans, rejected_spans``.

    ``formatted`` comes from :func:`format_preferences`. The spans are the characters of a completion that training
    learns, each ``start`` (from 0) and ``stop`` (exclusive). A part without turns is an empty text. A record must fit
    into one row, so a pair of more than ``max_turns`` turns gives none: it stays in ``formatted``, whose rows are
    spread over tasks, to be read turn by turn.
    """
    short = formatted.groupBy(F.col("pair_id").alias("_pair")).agg(F.count(F.lit(1)).alias("_turns")).where(F.col("_turns") <= max_turns)
    rows = formatted.join(short, formatted["pair_id"].eqNullSafe(short["_pair"]), "left_semi")
    said = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "rendered", "loss_from")
    parts = rows.groupBy("pair_id").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("part") == p, said))).alias(p) for p in ("prompt", "chosen", "rejected")])

    def joined(part: str) -> Column:
        return F.array_join(F.transform(part, lambda t: t["rendered"]), "")

    def spans(part: str) -> Column:
        span = "array<struct<start:int,stop:int>>"
        start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))
        return F.aggregate(part, start, lambda found, t: F.struct(
            (found["at"] + F.length(t["rendered"])).alias("at"),
            F.when(t["loss_from"].isNull(), found["spans"]).otherwise(F.concat(found["spans"], F.array(F.struct(
                (found["at"] + t["loss_from"]).alias("start"), (found["at"] + F.length(t["rendered"])).alias("stop"))).cast(span))).alias("spans")),
            lambda found: found["spans"])

    return parts.select("pair_id", *[joined(p).alias(p) for p in ("prompt", "chosen", "rejected")],
                        *[spans(p).alias(f"{p}_spans") for p in ("chosen", "rejected")])
