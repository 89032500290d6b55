"""Chat formatting by prefix-target expansion, with built-in functions only."""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup
from shoplake.runtime import checkpoint_with_count, get_parallelism

TURNS_PER_TASK = 128

# Strings that widespread tokenizers and chat templates take for control tokens.
RESERVED_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``turn_start``, its role, ``text_start``, its text and ``turn_end``.

    Inside roles and texts, backslashes are doubled, and one is put after the first character of every
    marker and ``reserved`` string. So no text can forge a turn, and every text can be restored.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = RESERVED_TOKENS

    def __post_init__(self):
        if any(
            len(control) < 2 or "\\" in control
            for control in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "a control string has two characters or more, and no backslash"
            )
        overlaps = any(
            one[0] in other[1:] for one in self.markers for other in self.markers
        )
        if overlaps or sum(
            one.startswith(other) for one in self.markers for other in self.markers
        ) > len(self.markers):
            raise ValueError("markers must differ, and none may begin inside another")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: Column) -> Column:
        controls = ["\\", *self.markers, *self.reserved]
        openings = re.escape("".join(sorted({control[0] for control in controls})))
        return F.regexp_replace(
            text,
            f"(?s)(?=[{openings}])(?={'|'.join(map(re.escape, controls))}).",
            r"$0\\",
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a formatted example, as they were given."""
        start, middle, end = map(re.escape, self.markers)
        turn = F.lit(f"(?s){start}(.*?){middle}(.*?){end}")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn, 1),
            F.regexp_extract_all(formatted, turn, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


def expand_examples(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    train_on_end: bool = False,
    keep_unanswered: bool = False,
    turns_per_task: int = TURNS_PER_TASK,
) -> DataFrame:
    """One training example for each reply in ``conversations``, whose rows are ``conv_id, turn, role, text``.

    An example has its ``conv_id``, its ``text``, which is the reply after all turns before it, their number
    ``n_turns``, and ``is_whole``, if no turn follows. Only the code points from ``loss_start``, counted from 0,
    to before ``loss_end`` are trainable: the reply, with its end marker if ``train_on_end``. With
    ``keep_unanswered``, a conversation that does not end in a reply also gives an example of all its
    turns, in which nothing is trainable.

    A null role or text is empty, and a text may be of any length. Null turn numbers come last, ties are ordered by
    role and text, and a repeated row is a turn of its own. Rows without a ``conv_id`` form one conversation. Other
    columns are ignored, and no rows give no examples.

    Turns are shuffled before the expansion, and a task holds no more of a conversation than its last example does.
    The examples grow with the square of the turns, so those of a conversation with over ``turns_per_task`` are cut
    by several tasks.
    """
    transcripts = reduce(
        DataFrame.unionByName,
        _partition_transcripts(conversations, template, target_role, turns_per_task),
    )
    return _build_prefix_examples(transcripts, template, train_on_end, keep_unanswered)


def round_trip(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_task: int = TURNS_PER_TASK,
) -> DataFrame:
    """``read_back`` of ``expand_examples`` with ``keep_unanswered``, shuffling only the long conversations' replies."""
    parts = _partition_transcripts(conversations, template, "assistant", turns_per_task)
    examples = (
        _build_prefix_examples(
            transcripts, template, train_on_end=False, keep_unanswered=True
        )
        for transcripts in parts
    )
    return reduce(
        DataFrame.union,
        (parse_and_digest_examples(part, template) for part in examples),
    )


def parse_and_digest_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse ``examples`` and digest each conversation, to prove that formatting lost and leaked nothing.

    ``n_turns`` and ``turns_sha256`` (role, line break, text and line break per turn) come from the whole example,
    and are null without one. ``loss_chars`` and ``loss_sha256`` cover the trainable text of all examples in order,
    unescaped, and ``formatted_chars`` their full length.
    """
    trainable = F.substring(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    parsed = examples.select(
        "conv_id",
        F.when(F.col("is_whole"), template.turns(F.col("text"))).alias("turns"),
        F.struct("n_turns", template.unescape(trainable).alias("text")).alias("reply"),
        F.length("text").alias("n_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    replies = F.array_join(F.sort_array(F.collect_list("reply"))["text"], "")
    return parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.length(replies).cast("long").alias("loss_chars"),
        F.sha2(replies, 256).alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
    )


def _partition_transcripts(
    conversations: DataFrame,
    template: ChatTemplate,
    target_role: str,
    turns_per_task: int,
) -> list[DataFrame]:
    """The transcripts of the short conversations, each in one task, and those of any long ones, each in several."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    # Inside a struct, a null id joins like any other.
    turns = conversations.select(
        "conv_id", "turn", role, text, F.struct("conv_id").alias("key")
    )
    long, n_long = checkpoint_with_count(
        turns.groupBy("key").count().filter(F.col("count") > turns_per_task)
    )
    if not n_long:
        return [_build_transcripts(turns, template, target_role)]
    few, many = (
        lookup(turns, long, "key", how, ["turn", "text"])
        for how in ("left_anti", "left_semi")
    )
    return [
        _build_transcripts(few, template, target_role),
        _salt_transcripts(
            _build_transcripts(many, template, target_role), turns_per_task
        ),
    ]


def _build_transcripts(
    turns: DataFrame, template: ChatTemplate, target_role: str
) -> DataFrame:
    """Per conversation: its formatted ``transcript``, its turns' ``places`` in that, and their ``last`` number."""
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.text_start),
    )
    body = F.concat(template.escape(F.col("text")), F.lit(template.turn_end))
    turns = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    turns = turns.withColumns({"header": header, "body": body})

    in_order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends_at = F.sum(F.length("header") + F.length("body")).over(so_far).cast("int")
    turns = turns.withColumns(
        {"n_turns": F.row_number().over(in_order), "end": ends_at}
    )

    is_reply = (F.col("role") == target_role).alias("is_reply")
    start = (F.col("end") - F.length("body")).alias("start")
    written = F.struct("n_turns", F.concat("header", "body").alias("text"))
    return turns.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(written))["text"], "").alias(
            "transcript"
        ),
        F.collect_list(F.struct("n_turns", is_reply, start, "end")).alias("places"),
        F.max("n_turns").alias("last"),
    )


def _salt_transcripts(transcripts: DataFrame, turns_per_task: int) -> DataFrame:
    """Each transcript in several tasks, each with some of its places, dealt by a hash so that they cost alike."""
    n_tasks = get_parallelism(transcripts.sparkSession)
    n_shares = F.least(F.ceil(F.col("last") / turns_per_task), F.lit(4 * n_tasks))
    shares = transcripts.withColumn(
        "share", F.explode(F.sequence(F.lit(0), n_shares - 1))
    )
    own = F.filter(
        "places",
        lambda place: F.pmod(F.hash(place["n_turns"]), n_shares) == F.col("share"),
    )
    return (
        shares.withColumn("places", own)
        .repartition(n_tasks, "conv_id", "share")
        .drop("share")
    )


def _build_prefix_examples(
    transcripts: DataFrame,
    template: ChatTemplate,
    train_on_end: bool,
    keep_unanswered: bool,
) -> DataFrame:
    places = transcripts.select("conv_id", "transcript", "last", F.inline("places"))
    is_reply = F.col("is_reply")
    is_whole = F.col("n_turns") == F.col("last")
    end = F.col("end")
    return places.filter(is_reply | (is_whole & F.lit(keep_unanswered))).select(
        "conv_id",
        "n_turns",
        is_whole.alias("is_whole"),
        F.left("transcript", end).alias("text"),
        F.when(is_reply, F.col("start")).otherwise(end).alias("loss_start"),
        F.when(is_reply, end - (0 if train_on_end else len(template.turn_end)))
        .otherwise(end)
        .alias("loss_end"),
    )
