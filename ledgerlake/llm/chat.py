r"""Chat training windows with a reversible template.

A turn is written ``<|role|>\ntext<|end|>\n``. Inside texts, ``\`` becomes ``\\`` and ``<|`` becomes ``<\|``, so no
text can forge a mark and every text can be read back.

A long conversation is cut into windows of at most ``budget`` tokens at turn boundaries: running sums of turn sizes
decide how many turns a window takes. Every later window starts with the conversation's system turn and the last
``history`` turns before it, which count towards its budget, so an answer is seldom without its question.
Each assistant text is a training target in the one window where it is new; repeated turns are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>\n"
TARGET_ROLE, KEPT_ROLE = "assistant", "system"
# Windows are filled in stretches of this many turns, so that the longest conversation is not one row.
STRETCH = 1000


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def turn_tokens(text: Column) -> Column:
    """A turn's size in tokens, taken as a quarter of its characters plus four for its marks."""
    return F.ceil(F.char_length(text) / 4) + 4


def window_turns(rows: DataFrame, budget: int, history: int) -> DataFrame:
    """(conv_id, window, at, new): which turns each window holds, from ``rows`` (conv_id, at, role, text).

    A window is named after its first new turn. That turn decides what is repeated before it: the system turn and as
    many turns of history as fit beside it, or nothing where not even the system turn does.
    """
    order = Window.partitionBy("conv_id").orderBy("at")
    sized = rows.select("conv_id", "at", turn_tokens(F.col("text")).alias("size"), (F.col("role") == KEPT_ROLE).alias("keep")).withColumn(
        "kept", F.first(F.when(F.col("keep"), F.struct("at", "size")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    choices = []
    for k in range(history, -1, -1):
        # the last k turns, and the system turn unless it is one of them
        apart = F.col("kept.at") < F.col("at") - k
        held = sum((F.lag("size", i).over(order) for i in range(1, k + 1)), F.when(apart, F.col("kept.size")).otherwise(0))
        turns = F.array_compact(F.array(F.when(apart, F.col("kept.at")), *[F.col("at") - i for i in range(k, 0, -1)]))
        choices.append(F.when(held + F.col("size") <= budget, F.struct(held.cast("long").alias("size"), turns.alias("turns"))))
    nothing = F.struct(F.lit(0).cast("long").alias("size"), F.array().cast("array<int>").alias("turns"))
    sized = sized.select("conv_id", "at", "size", F.coalesce(*choices, nothing).alias("again"))

    def place(done, turn):
        fits = done["used"] + turn["size"] <= budget
        return F.struct(F.array_append(done["windows"], F.when(fits, F.element_at(done["windows"], -1)).otherwise(turn["at"])).alias("windows"),
                        (F.when(fits, done["used"]).otherwise(turn["again"]["size"]) + turn["size"]).alias("used"))

    stretches = sized.groupBy("conv_id", F.floor(F.col("at") / STRETCH)).agg(F.sort_array(F.collect_list(F.struct("at", "size", "again"))).alias("turns"))
    full = F.struct(F.array().cast("array<int>").alias("windows"), F.lit(budget).cast("long").alias("used"))
    placed = stretches.withColumn("windows", F.aggregate("turns", full, place)["windows"]).select(
        "conv_id", F.inline(F.arrays_zip("turns", "windows"))).select("conv_id", F.col("windows").alias("window"), "turns.*")
    repeated = F.when(F.col("at") == F.col("window"), F.col("again.turns")).otherwise(F.array().cast("array<int>"))
    held = F.concat(F.array(F.struct("at", F.lit(True).alias("new"))), F.transform(repeated, lambda t: F.struct(t.alias("at"), F.lit(False).alias("new"))))
    return placed.select("conv_id", "window", F.inline(held))


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 2) -> DataFrame:
    """(conv_id, window, repeated, text, loss) from turns (conv_id, turn, role, text).

    ``window`` is the position of the window's first new turn, from 0. ``repeated`` counts the turns at its start that
    earlier windows hold already. ``loss`` lists the (start, length) of the training targets in ``text``, in characters.
    Turns follow ``turn``; equal or null numbers are ordered by role and text. A null role or text is empty. Turns are
    never cut, so a window exceeds the budget only where a single turn does, which it then holds alone.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("conv_id", (F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")) - 1).alias("at"), "role", "text")
    held = window_turns(rows, budget, history).withColumnsRenamed({"conv_id": "_conv", "at": "_at"})
    placed = rows.join(held, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("at") == F.col("_at")))
    role = F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))
    head = F.concat(F.lit("<|"), role, F.lit("|>\n"))
    body = escape(F.col("text"))
    written = placed.select("conv_id", "window", "at", "new", (F.col("new") & (F.col("role") == TARGET_ROLE)).alias("target"),
                            head.alias("head"), body.alias("body"))
    size = F.char_length("head") + F.char_length("body") + len(END)
    written = written.withColumn("start", F.sum(size).over(Window.partitionBy("conv_id", "window").orderBy("at")) - len(END) - F.char_length("body"))
    parts = F.sort_array(F.collect_list(F.struct("at", F.concat("head", "body", F.lit(END)).alias("part"))))
    loss = F.sort_array(F.collect_list(F.when(F.col("target"), F.struct(
        F.col("start").cast("long").alias("start"), F.char_length("body").cast("long").alias("length")))))
    return written.groupBy("conv_id", "window").agg(
        F.sum((~F.col("new")).cast("int")).cast("int").alias("repeated"),
        F.array_join(F.transform(parts, lambda p: p["part"]), "").alias("text"), loss.alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """Read the windows back: (conv_id, n_turns, turns, loss_text, formatted_chars) per conversation.

    ``turns`` is each turn once, as role, line break, text, line break; ``loss_text`` is all text under the mask.
    """
    ended = F.split("text", r"<\|end\|>\n")
    new = F.slice(ended, F.col("repeated") + 1, F.size(ended) - 1 - F.col("repeated"))
    head = r"(?s)^<\|((?:[^\\|]|\\.)*)\|>\n(.*)$"
    turns = F.transform(new, lambda t: F.concat(
        unescape(F.regexp_extract(t, head, 1)), F.lit("\n"), unescape(F.regexp_extract(t, head, 2)), F.lit("\n")))
    loss = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    per_window = windows.select("conv_id", "window", F.size(new).alias("n"), F.array_join(turns, "").alias("turns"),
                                F.array_join(loss, "").alias("loss_text"), F.char_length("text").alias("chars"))
    in_order = F.sort_array(F.collect_list(F.struct("window", "turns", "loss_text")))
    return per_window.groupBy("conv_id").agg(
        F.sum("n").cast("long").alias("n_turns"), F.sum("chars").cast("long").alias("formatted_chars"), in_order.alias("w")).select(
        "conv_id", "n_turns", F.array_join(F.transform("w", lambda w: w["turns"]), "").alias("turns"),
        F.array_join(F.transform("w", lambda w: w["loss_text"]), "").alias("loss_text"), "formatted_chars")


def chat_report(turns: DataFrame, **limits) -> DataFrame:
    """Per conversation, sizes and digests of what its formatted windows hold when read back."""
    return read_turns(chat_windows(turns, **limits)).select(
        "conv_id", "n_turns", F.sha2(F.col("turns"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text"), 256).alias("loss_sha256"), "formatted_chars")
