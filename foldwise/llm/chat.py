"""Format conversations as training text with a loss mask, using built-in Spark functions.

A template defines the markers for each role, which segments contribute to the loss, and a
finite-state machine that validates the order of roles.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.values import column
from foldwise.llm.expressions import build_alternation_regex, let, extract_matches
from foldwise.operators.joins import LookupTable
from foldwise.operators.ranking import with_row_number
from foldwise.session import materialize


@dataclass(frozen=True)
class TurnStateMachine:
    """State machine that starts in the first state and follows ``transitions[state][role]``."""

    transitions: Mapping[str, Mapping[str, str]]
    accepting: Sequence[str]

    def __post_init__(self) -> None:
        targets = {
            state for edges in self.transitions.values() for state in edges.values()
        }
        if unknown := {*targets, *self.accepting} - set(self.transitions):
            raise ValueError(
                f"states {sorted(unknown)} have no entry in the transitions"
            )

    def outcomes(self, roles: Column) -> Column:
        """Return the final ``state`` and number of roles consumed (``took``) for each start state.

        A role with no valid transition halts the machine with a null state. Evaluating every start
        state lets the parts of a long conversation be processed independently.
        """
        states = list(self.transitions)
        transition_table = F.array(
            *(
                _literal_map(
                    {role: states.index(target) for role, target in edges.items()},
                    "int",
                )
                for edges in self.transitions.values()
            )
        )

        def step(acc: Column, role: Column) -> Column:
            state = transition_table[acc["state"]][role]
            return _run(state, acc["took"] + state.isNotNull().cast("int"))

        starts = F.lit(list(range(len(states))))
        return F.transform(
            starts, lambda start: F.aggregate(roles, _run(start, F.lit(0)), step)
        )

    def verdict(self, outcomes_by_part: Column) -> Column:
        """Combine per-part outcomes into a struct of ``valid`` and ``error_turn``.

        ``error_turn`` is the zero-based index of the first out-of-order turn. A conversation that
        only ends too early is invalid and has a null ``error_turn``.
        """

        def step(acc: Column, outcomes: Column) -> Column:
            outcome = outcomes[acc["state"]]
            return _run(
                outcome["state"], acc["took"] + F.coalesce(outcome["took"], F.lit(0))
            )

        def finish(acc: Column) -> Column:
            accepted = acc["state"].isin(
                *map(list(self.transitions).index, self.accepting)
            )
            return F.struct(
                F.coalesce(accepted, F.lit(False)).alias("valid"),
                F.when(acc["state"].isNull(), acc["took"]).alias("error_turn"),
            )

        return F.aggregate(outcomes_by_part, _run(F.lit(0), F.lit(0)), step, finish)


def _run(state: Column, n_consumed: Column) -> Column:
    """Build the state machine's accumulator struct.

    The cast makes ``state`` nullable; otherwise a shuffle would turn a halted (null) state into 0.
    """
    return F.struct(state, n_consumed).cast("struct<state: int, took: bigint>")


def _literal_map(entries: Mapping[str, object], value_type: str) -> Column:
    literals = [F.lit(item) for entry in entries.items() for item in entry]
    return F.create_map(*literals).cast(f"map<string, {value_type}>")


ALTERNATING_TURNS = TurnStateMachine(
    transitions={
        "opening": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    accepting=["answered"],
)


@dataclass(frozen=True)
class RoleFormat:
    """The markers around a role's text, and whether the text and suffix contribute to the loss."""

    prefix: str
    suffix: str
    learn_text: bool = False
    learn_suffix: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns as text.

    ``controls`` are the tokenizer's special tokens. To prevent marker injection, any that appear in
    a text are escaped with a backslash after the first character, and existing backslashes are
    doubled. A role without a format has its name written between the first two ``other_role``
    markers.
    """

    roles: Mapping[str, RoleFormat]
    controls: Sequence[str]
    other_role: tuple[str, str, str]
    order: TurnStateMachine = ALTERNATING_TURNS

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        for marker in [
            *(role.suffix for role in self.roles.values()),
            *self.other_role[1:],
        ]:
            period = next(
                n for n in range(1, len(marker) + 2) if marker.startswith(marker[n:])
            )
            if not any(token in marker[:period] for token in self.controls):
                raise ValueError(
                    f"a text could imitate {marker!r}; it needs a control string"
                )

    def escaped(self, text: Column) -> Column:
        doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(
            doubled, f"(?s)(?={build_alternation_regex(self.controls)}).", r"$0\\"
        )

    @staticmethod
    def unescaped(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, turn: Column) -> Column:
        """Return a turn's prefix, text and suffix, each as a struct of ``text`` and ``loss``."""
        role, formats = turn["role"], self.roles.items()
        start, separator, end = map(F.lit, self.other_role)
        prefix = _literal_map({name: f.prefix for name, f in formats}, "string")[role]
        suffix = _literal_map({name: f.suffix for name, f in formats}, "string")[role]
        segments = [
            (F.coalesce(prefix, F.concat(start, self.escaped(role), separator)), []),
            (self.escaped(turn["text"]), [name for name, f in formats if f.learn_text]),
            (F.coalesce(suffix, end), [name for name, f in formats if f.learn_suffix]),
        ]
        return F.array(
            *(
                F.struct(text.alias("text"), role.isin(loss_roles).alias("loss"))
                for text, loss_roles in segments
            )
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of ``role`` and ``text`` structs."""
        start, separator, end = map(re.escape, self.other_role)
        formats = sorted(self.roles.items(), key=lambda entry: -len(entry[1].prefix))
        patterns = {
            n: f"(?s){re.escape(f.prefix)}(.*?){re.escape(f.suffix)}"
            for n, f in formats
        }
        fallback = f"(?s){start}(.*?){separator}(.*?){end}"

        def parse_turn(turn: Column) -> Column:
            def extract(pattern: str, group: int) -> Column:
                return self.unescaped(F.regexp_extract(turn, pattern, group))

            cases = [
                F.when(
                    turn.startswith(f.prefix),
                    F.struct(F.lit(name), extract(patterns[name], 1)),
                )
                for name, f in formats
            ]
            parsed = F.coalesce(
                *cases, F.struct(extract(fallback, 1), extract(fallback, 2))
            )
            return parsed.cast("struct<role: string, text: string>")

        return F.transform(
            extract_matches(formatted, "|".join([*patterns.values(), fallback])),
            parse_turn,
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": RoleFormat("<s>[INST] ", " [/INST]"),
        "assistant": RoleFormat(" ", "</s>", learn_text=True),
    },
    controls=[
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[ROLE]",
        "[/ROLE]",
    ],
    other_role=("[ROLE]", "[/ROLE]", "</s>"),
)
HEADER_TEMPLATE = ChatTemplate(
    roles={
        "assistant": RoleFormat("<|start|>assistant<|message|>", "<|end|>", True, True),
    },
    controls=["<|start|>", "<|message|>", "<|end|>", "<|endoftext|>"],
    other_role=("<|start|>", "<|message|>", "<|end|>"),
)
"""Writes a role header on every turn and includes the assistant's end-of-turn token in the loss."""


def format_turns(
    df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    columns: Sequence[str] = ("conv_id", "turn", "role", "text"),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Validate and format conversations, given as one row per turn in the named ``columns``.

    Returns one row per ``turns_per_part`` turns of a conversation, so no row is too large for a
    task: ``conv_id``, ``part``, ``n_parts``, ``n_turns``, ``segments`` (``text`` and ``loss``), and
    the conversation-level ``valid`` and ``error_turn``. Invalid conversations are also formatted.

    Null texts and roles become empty strings, and null ids are grouped into one conversation. Null
    turn numbers sort last, ties are broken by role and text, and duplicate rows are kept as
    separate turns.
    """
    conv_id, turn, role, text = map(column, columns)
    turn_struct = F.struct(
        turn.isNull().alias("lacks_number"),
        turn.alias("number"),
        F.coalesce(role.cast("string"), F.lit("")).alias("role"),
        F.coalesce(text.cast("string"), F.lit("")).alias("text"),
    )
    turns_df = df.select(conv_id.alias("conv_id"), turn_struct.alias("turn"))
    long_convs_df = (
        turns_df.groupBy("conv_id").count().filter(F.col("count") > turns_per_part)
    )
    long_ids = LookupTable.of(materialize(long_convs_df.select("conv_id")), ["conv_id"])

    short_turns_df = (
        long_ids.attach(turns_df, "left_anti") if long_ids.n_rows else turns_df
    )
    parts_df = _parts(short_turns_df, F.lit(0), template).withColumns(
        {"n_parts": F.lit(1), "verdict": template.order.verdict(F.array("outcomes"))}
    )
    if long_ids.n_rows:
        numbered_df = with_row_number(
            long_ids.attach(turns_df, "left_semi"),
            [F.col("turn")],
            "place",
            ["conv_id"],
        )
        split_df = _parts(
            numbered_df, F.expr(f"int((place - 1) div {turns_per_part})"), template
        )
        sorted_outcomes = F.sort_array(F.collect_list(F.struct("part", "outcomes")))[
            "outcomes"
        ]
        validation_df = split_df.groupBy("conv_id").agg(
            F.count("*").cast("int").alias("n_parts"),
            template.order.verdict(sorted_outcomes).alias("verdict"),
        )
        parts_df = parts_df.unionByName(
            LookupTable.of(materialize(validation_df), ["conv_id"]).attach(split_df)
        )
    return parts_df.select(
        "conv_id", "part", "n_parts", "n_turns", "segments", "verdict.*"
    )


def _parts(
    turns_df: DataFrame, part_index: Column, template: ChatTemplate
) -> DataFrame:
    grouped_df = turns_df.groupBy("conv_id", part_index.alias("part")).agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.count("*").alias("n_turns"),
    )
    return grouped_df.select(
        "conv_id",
        "part",
        "n_turns",
        F.flatten(F.transform("turns", template.segments)).alias("segments"),
        let(F.col("turns.role"), template.order.outcomes).alias("outcomes"),
    )


def assemble_conversations(parts_df: DataFrame) -> DataFrame:
    """Merge the parts from ``format_turns`` into one row per conversation and add its ``text``.

    Only multi-part conversations are shuffled again. Each conversation must fit in a single row;
    if it might not, write out the parts instead.
    """
    group_keys = ["conv_id", "valid", "error_turn"]
    sorted_segments = F.sort_array(F.collect_list(F.struct("part", "segments")))[
        "segments"
    ]
    merged_df = (
        parts_df.filter("n_parts > 1")
        .groupBy(group_keys)
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.flatten(sorted_segments).alias("segments"),
        )
    )
    conversations_df = (
        parts_df.filter("n_parts = 1").select(merged_df.columns).union(merged_df)
    )
    return conversations_df.withColumn("text", F.array_join("segments.text", ""))
