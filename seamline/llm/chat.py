"""Chat conversations as training windows of bounded length.

Prefix sums of the turns' lengths cut a conversation between turns. Every window opens
with the system turn and repeats a limited stretch of the turns before it, so that a
reply keeps its context; the loss mask covers the replies that are new in the window,
so each one is a target exactly once. All of it is DataFrame work: running sums over a
conversation's turns, never a whole conversation in one array before it is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256
TARGET_ROLE = "assistant"
START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """No control string can stand in the result: each ``<|`` gets a backslash in
    between, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def estimated_tokens(text: Column) -> Column:
    """About one token for four bytes, and the marks of a turn."""
    return F.ceil(F.octet_length(text) / 4) + 4


def format_windows(turns: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS,
                   tokens=estimated_tokens) -> DataFrame:
    """``(conv_id, window, formatted, n_repeated, targets)`` from rows ``(conv_id, turn,
    role, text)``.

    The first ``n_repeated`` turns of a window are repetitions; ``targets`` lists start
    and length, in characters of ``formatted``, of the texts under the loss mask. A window
    is longer than ``window_tokens`` only where a single turn, or the system turn, leaves
    no choice. Null roles and texts count as empty; turns with the same number, null first, are
    ordered by role and text; repeated rows stay; a null id is a conversation like any other."""
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy("turn", "role", "text")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("tokens", tokens(F.col("text")))
    rows = rows.withColumn("place", F.row_number().over(in_order))
    by_place = conversation.orderBy("place")
    rows = (rows.withColumn("is_system", (F.col("place") == 1) & (F.col("role") == "system"))
            .withColumn("before", F.sum("tokens").over(by_place) - F.col("tokens"))
            .withColumn("system_tokens", F.max(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(conversation)))
    # Spans of half the room, and large turns alone, keep every window within its room.
    half = F.greatest(F.lit(1), F.floor((window_tokens - history_tokens - F.col("system_tokens")) / 2))
    rows = rows.withColumn("span", F.floor(F.col("before") / half)).withColumn("large", F.col("tokens") > half)
    opens = ((F.col("span") != F.lag("span").over(by_place)) | F.col("large") | F.lag("large").over(by_place))
    rows = rows.withColumn("opens", F.coalesce(opens & (F.col("place") > 1), F.lit(False)).cast("int"))
    rows = rows.withColumn("own_window", F.sum("opens").over(by_place).cast("long"))
    following = conversation.orderBy("own_window").rangeBetween(1, 1)
    repeats = F.min("before").over(following) - F.col("before") <= history_tokens
    rows = rows.withColumn("last_window", F.max("own_window").over(conversation)).withColumn("repeats", F.coalesce(repeats, F.lit(False)))
    shown = rows.withColumn("window", F.explode(F.sequence(
        "own_window", F.when(F.col("is_system"), F.col("last_window")).otherwise(F.col("own_window") + F.col("repeats").cast("int")))))
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    shown = shown.select("conv_id", "window", "place", (F.col("window") > F.col("own_window")).alias("repeated"), "role",
                         head.alias("head"), escape(F.col("text")).alias("body"))
    piece = F.concat("head", "body", F.lit(END))
    in_window = Window.partitionBy("conv_id", "window").orderBy("place")
    shown = shown.withColumn("piece", piece).withColumn("start", F.sum(F.length("piece")).over(in_window) - F.length("piece") + F.length("head"))
    target = F.when((F.col("role") == TARGET_ROLE) & ~F.col("repeated"), F.struct(
        F.col("start").cast("long").alias("start"), F.length("body").cast("long").alias("length")))
    return (shown.groupBy("conv_id", "window")
            .agg(F.array_sort(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
                 F.sum(F.col("repeated").cast("long")).alias("n_repeated"), F.array_sort(F.collect_list(target)).alias("targets"))
            .select("conv_id", "window", F.array_join(F.col("pieces.piece"), "").alias("formatted"), "n_repeated", "targets"))


def read_windows(windows: DataFrame) -> DataFrame:
    """What formatted windows say: per window the new turns ``(role, text)`` and the texts
    under the loss mask, all unescaped."""
    pieces = F.split("formatted", r"<\|im_end\|>\n")
    turns = F.transform(F.slice(pieces, F.col("n_repeated").cast("int") + 1, F.greatest(F.lit(0), F.size(pieces) - 1 - F.col("n_repeated").cast("int"))),
                        lambda piece: F.struct(
                            F.url_decode(F.substring_index(F.substr(piece, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
                            unescape(F.substr(piece, F.locate("\n", piece) + 1)).alias("text")))
    targets = F.transform("targets", lambda t: unescape(F.substr(F.col("formatted"), (t["start"] + 1).cast("int"), t["length"].cast("int"))))
    return windows.select("conv_id", "window", F.length("formatted").cast("long").alias("n_chars"), turns.alias("turns"), targets.alias("targets"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation with digests of its turns and of its training targets, read
    back from the windows: two formats of the same corpus can be compared by them."""
    read = read_windows(windows).select(
        "conv_id", "window", "n_chars", F.size("turns").alias("n"), F.array_join("targets", "").alias("loss"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").cast("long").alias("n_turns"), F.sum("n_chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "said", "loss"))).alias("parts"))
    said, loss = (F.array_join(F.col(f"parts.{name}"), "") for name in ("said", "loss"))
    return whole.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
                        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
