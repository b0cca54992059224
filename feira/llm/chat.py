"""Chat formatting by prefix-target expansion: one training example per reply, with all earlier turns as context."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.session import shuffle_partitions

# Escape sequence prefix. It is itself escaped so that text resembling an escape sequence round-trips.
_ESCAPE = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that formats a turn as ``opening``, role, ``separator``, text and ``closing``.

    These three control tokens and the ``reserved`` ones are escaped in roles and texts to prevent turn injection.
    Their first character is replaced with a numeric character reference, so ``</s>`` becomes ``&#60;/s>``.
    """

    opening: str = "<s>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        tokens = self._controls[1:]
        if any(
            len(token) < 2 or token[0].isdigit() or set(token) & set("&#;\\")
            for token in tokens
        ):
            raise ValueError(
                "control strings need two characters, no leading digit and none of & # ; \\"
            )
        if any(
            token[0] in other[1:] or token != other and other.startswith(token)
            for token in tokens
            for other in tokens
        ):
            raise ValueError("control strings must not be able to overlap")

    @property
    def _controls(self) -> list[str]:
        return [_ESCAPE, self.opening, self.separator, self.closing, *self.reserved]

    def escape(self, text: Column) -> Column:
        for token in self._controls:
            text = F.replace(text, F.lit(token), F.lit(_escape_control_token(token)))
        return text

    def unescape(self, text: Column) -> Column:
        for token in reversed(self._controls):
            text = F.replace(text, F.lit(_escape_control_token(token)), F.lit(token))
        return text

    def parse(self, transcript: Column) -> Column:
        """Parse a formatted transcript into an array of turn structs with the unescaped ``role`` and ``text``."""

        def parse_turn(formatted_turn: Column) -> Column:
            role = F.substring_index(formatted_turn, self.separator, 1).substr(
                len(self.opening) + 1, 2**31 - 1
            )
            text = F.substring_index(formatted_turn, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(transcript, rf"\Q{self.closing}\E"), ""), parse_turn
        )


def _escape_control_token(token: str) -> str:
    return f"{_ESCAPE}{ord(token[0])};{token[1:]}"


def prefix_target_examples(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    chars_per_task: int = 2**24,
) -> DataFrame:
    """Build one example per reply in ``turns_df`` (conv_id, turn, role, text) from the conversation up to that reply.

    Returns conv_id, ``example`` (zero-based), ``n_turns``, ``text``, ``loss_start`` and ``loss_end``. The loss mask
    is the zero-based code point range ``[loss_start, loss_end)``, which covers only the last reply's text.
    Turns after the last reply are dropped, unless ``keep_unanswered`` adds an example with an empty loss mask.

    Null roles and texts are treated as empty, and rows with a null conv_id form one conversation. Rows are not
    deduplicated. Null turn numbers sort last, and ties are broken by role and text. Other columns are ignored, and
    empty input gives empty output. Text is never truncated. Each example is one string, so a conversation must fit
    in one row. Output size is quadratic in conversation length, so the examples of long conversations are
    repartitioned in chunks of about ``chars_per_task`` characters.
    """
    transcripts_df = _build_transcripts(
        turns_df, template, reply_role, keep_unanswered
    ).where(F.size("targets") > 0)
    examples_per_task = F.greatest(
        F.floor(chars_per_task / F.length("transcript")), F.lit(1)
    ).cast("int")
    transcripts_df = transcripts_df.withColumn("per_task", examples_per_task)
    needs_split = F.size("targets") > F.col("per_task")
    chunks_df = (
        transcripts_df.where(needs_split)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), F.size("targets") - 1, "per_task"))
        )
        .withColumn(
            "targets", F.slice("targets", F.col("first") + 1, F.col("per_task"))
        )
        .repartition(shuffle_partitions(turns_df.sparkSession), "conv_id", "first")
    )
    chunks_df = chunks_df.unionByName(
        transcripts_df.where(~needs_split).withColumn("first", F.lit(0))
    )
    return chunks_df.select(
        "conv_id",
        "transcript",
        "first",
        F.posexplode("targets").alias("place", "target"),
    ).select(
        "conv_id",
        (F.col("first") + F.col("place")).alias("example"),
        "target.n_turns",
        F.substring(
            "transcript", 1, F.col("target.loss_end") + len(template.closing)
        ).alias("text"),
        "target.loss_start",
        "target.loss_end",
    )


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return template.unescape(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def _build_transcripts(
    turns_df: DataFrame, template: ChatTemplate, reply_role: str, keep_unanswered: bool
) -> DataFrame:
    """Return each conversation's full formatted ``transcript`` and the ``targets`` at which its examples end."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turns_df = turns_df.select("conv_id", "turn", role, text)
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    body = template.escape(F.col("text"))
    header = F.concat(
        F.lit(template.opening),
        template.escape(F.col("role")),
        F.lit(template.separator),
    )
    is_reply = F.col("role") == reply_role
    formatted_df = turns_df.repartition("conv_id").withColumn(
        "written", F.concat(header, body, F.lit(template.closing))
    )
    offsets_df = formatted_df.select(
        "conv_id",
        "written",
        F.row_number().over(turn_window).alias("n_turns"),
        (F.sum(F.length("written")).over(cumulative_window) - len(template.closing))
        .cast("int")
        .alias("loss_end"),
        F.when(is_reply, F.length(body)).otherwise(0).alias("trainable"),
        (
            is_reply
            | F.lit(keep_unanswered) & F.lead("role").over(turn_window).isNull()
        ).alias("is_target"),
    )
    target = F.struct(
        "n_turns",
        (F.col("loss_end") - F.col("trainable")).alias("loss_start"),
        "loss_end",
    )
    return offsets_df.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "written")))["written"], ""
        ).alias("transcript"),
        F.sort_array(F.collect_list(F.when(F.col("is_target"), target))).alias(
            "targets"
        ),
    )


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums from the examples to verify that formatting was lossless.

    ``turns_sha256`` hashes the role and text of every turn in the longest example, each followed by a newline.
    ``loss_sha256`` hashes the trainable texts in order, and ``formatted_chars`` is the total length of all examples.
    """
    trainable_df = examples_df.withColumn("trainable", trainable_text(template))
    conversations_df = trainable_df.groupBy("conv_id").agg(
        template.parse(F.max_by("text", "example")).alias("turns"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("example", "trainable")))["trainable"],
            "",
        ).alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return conversations_df.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
